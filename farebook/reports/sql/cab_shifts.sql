WITH rides AS (
    SELECT DISTINCT *, epoch(tpep_pickup_datetime) AS began, epoch(tpep_dropoff_datetime) AS ended
    FROM meter_trips
    WHERE vendorid IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
      AND ended - began BETWEEN 1 AND 21600
), takings AS (
    SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
           sum(TRY_CAST(total_amount AS DECIMAL(18, 2))) AS amount
    FROM yellow_trips GROUP BY ALL
), ordered AS (
    SELECT *, row_number() OVER earlier AS place, max(ended) OVER earlier AS reached
    FROM rides NATURAL LEFT JOIN takings
    WINDOW earlier AS (PARTITION BY meter_id ORDER BY began, ended, pulocationid, dolocationid, vendorid
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), numbered AS (
    SELECT *, count(*) FILTER (began - reached > 14400) OVER (PARTITION BY meter_id ORDER BY place) AS shift
    FROM ordered
)
SELECT meter_id, min(tpep_pickup_datetime) AS shift_start, max(tpep_dropoff_datetime) AS shift_end,
       count(*) AS n_trips,
       sum(greatest(ended - greatest(began, reached), 0)) AS hired_seconds,
       max(ended) - min(began) - hired_seconds AS idle_seconds,
       sum(amount)::DOUBLE AS amount
FROM numbered
GROUP BY meter_id, shift
