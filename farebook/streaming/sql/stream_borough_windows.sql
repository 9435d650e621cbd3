WITH windows AS (
    SELECT borough, total_amount,
           time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime)
               - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM yellow_trips LEFT JOIN taxi_zones ON locationid = pulocationid
    WHERE tpep_pickup_datetime IS NOT NULL
)
SELECT borough, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n_trips,
       sum(TRY_CAST(total_amount AS DECIMAL(18, 2)))::DOUBLE AS amount
FROM windows
GROUP BY ALL
