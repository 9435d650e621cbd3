WITH ends AS (
    SELECT pulocationid AS locationid, tpep_pickup_datetime AS moment, -1 AS step FROM yellow_trips
    UNION ALL
    SELECT dolocationid, tpep_dropoff_datetime, 1 FROM yellow_trips
),
hours AS (
    SELECT locationid, date_trunc('hour', moment) AS hour_start,
           count(*) FILTER (step < 0) AS n_pickups, count(*) FILTER (step > 0) AS n_dropoffs,
           sum(step)::BIGINT AS net
    FROM ends
    WHERE locationid IS NOT NULL AND moment IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       sum(net) OVER (PARTITION BY locationid, hour_start::DATE ORDER BY hour_start)::BIGINT
           AS running_net
FROM hours
