WITH dropoffs AS (
    SELECT dolocationid AS locationid, tpep_dropoff_datetime AS dropoff
    FROM yellow_trips
    WHERE locationid IS NOT NULL AND dropoff IS NOT NULL
),
pickups AS (
    SELECT pulocationid, tpep_pickup_datetime AS pickup FROM yellow_trips WHERE pickup IS NOT NULL
),
waits AS (
    SELECT locationid, dropoff, epoch(pickup) - epoch(dropoff) AS seconds
    FROM dropoffs ASOF LEFT JOIN pickups ON pulocationid = locationid AND dropoff < pickup
)
SELECT locationid, hour(dropoff)::INT AS dropoff_hour, count(*) AS n_dropoffs,
       count(*) FILTER (seconds <= 3600) AS n_matched,
       avg(seconds) FILTER (seconds <= 3600) AS mean_wait_seconds,
       max(seconds) FILTER (seconds <= 3600) AS max_wait_seconds
FROM waits
GROUP BY ALL
