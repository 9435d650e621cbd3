WITH rides AS (
    SELECT DISTINCT *, epoch(tpep_pickup_datetime) AS began, epoch(tpep_dropoff_datetime) AS ended
    FROM meter_trips
    WHERE vendorid IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
      AND ended - began BETWEEN 1 AND 21600
), moves AS (
    SELECT dolocationid AS from_zone, lead(pulocationid) OVER in_order AS to_zone,
           lead(began) OVER in_order - ended AS idle
    FROM rides
    WINDOW in_order AS (PARTITION BY meter_id ORDER BY began, ended, pulocationid, dolocationid, vendorid)
)
SELECT from_zone, to_zone, count(*) AS n_moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_zone) AS share_of_zone,
       sum(idle) AS idle_seconds,
       list(idle ORDER BY idle)[(count(*) + 1) // 2] AS median_idle_seconds
FROM moves
WHERE idle BETWEEN 0 AND 14400
GROUP BY from_zone, to_zone
