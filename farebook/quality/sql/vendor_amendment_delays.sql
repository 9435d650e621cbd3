WITH delays AS (
    SELECT DISTINCT amendment_id, vendorid,
           epoch(received_at - tpep_dropoff_datetime)::BIGINT AS seconds
    FROM trip_amendments
    WHERE received_at >= tpep_dropoff_datetime
)
SELECT vendorid,
       count(*) AS n_amendments,
       list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
       list(seconds ORDER BY seconds)[(99 * count(*) + 99) // 100] AS p99_seconds,
       max(seconds) AS max_seconds
FROM delays
GROUP BY vendorid
