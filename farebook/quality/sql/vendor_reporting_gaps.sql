WITH pickups AS (
    SELECT vendorid, tpep_pickup_datetime AS pickup
    FROM yellow_trips
    WHERE strftime(tpep_pickup_datetime, '%Y-%m') = file_month AND vendorid IS NOT NULL
),
pauses AS (
    SELECT vendorid, pickup AS gap_start,
           lead(pickup) OVER (PARTITION BY vendorid ORDER BY pickup) AS gap_end
    FROM pickups
),
gaps AS (
    SELECT *, epoch(gap_end) - epoch(gap_start) AS gap_seconds FROM pauses WHERE gap_seconds > 7200
)
SELECT gaps.*, count(pickup) AS n_other_trips
FROM gaps LEFT JOIN pickups ON pickup > gap_start AND pickup < gap_end
GROUP BY ALL
