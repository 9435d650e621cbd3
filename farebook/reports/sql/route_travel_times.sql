WITH timed AS (
    SELECT *, epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime) AS seconds
    FROM yellow_trips
)
SELECT pulocationid, dolocationid, (hour(tpep_pickup_datetime) // 6 * 6)::INT AS from_hour,
       count(*) AS n_trips,
       list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
       list(seconds ORDER BY seconds)[(9 * count(*) + 9) // 10] AS p90_seconds,
       avg(seconds) AS mean_seconds
FROM timed
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND seconds BETWEEN 60 AND 21600
GROUP BY 1, 2, 3
