WITH pickups AS (
    SELECT pulocationid, tpep_pickup_datetime AS pickup, total_amount,
           epoch(pickup) - epoch(lag(pickup) OVER (PARTITION BY pulocationid ORDER BY pickup))
               AS pause
    FROM yellow_trips
    WHERE pulocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
),
numbered AS (
    SELECT *,
           count(*) FILTER (pause > 900) OVER (PARTITION BY pulocationid ORDER BY pickup) AS spell
    FROM pickups
)
SELECT pulocationid, min(pickup) AS first_pickup, max(pickup) AS last_pickup, count(*) AS n_trips,
       sum(TRY_CAST(total_amount AS DECIMAL(18, 2)))::DOUBLE AS amount
FROM numbered
GROUP BY pulocationid, spell
