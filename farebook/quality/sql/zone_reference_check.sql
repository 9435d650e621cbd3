WITH ends AS (
    SELECT 'pickup' AS side, pulocationid AS locationid, 1 AS trip, total_amount FROM yellow_trips
    UNION ALL SELECT 'dropoff', dolocationid, 1, total_amount FROM yellow_trips
    UNION ALL SELECT unnest(['pickup', 'dropoff']), locationid, NULL, NULL FROM taxi_zones
),
used AS (
    SELECT side, locationid, count(trip) AS n_trips,
           sum(TRY_CAST(total_amount AS DECIMAL(18, 2)))::DOUBLE AS amount
    FROM ends
    GROUP BY ALL
)
SELECT side, used.locationid,
       CASE WHEN used.locationid IS NULL THEN 'missing'
            WHEN taxi_zones.locationid IS NULL THEN 'unlisted'
            WHEN n_trips = 0 THEN 'unused'
            WHEN borough IS NULL OR zone_name IS NULL THEN 'unnamed' END AS problem,
       n_trips, amount
FROM used LEFT JOIN taxi_zones USING (locationid)
WHERE problem IS NOT NULL
