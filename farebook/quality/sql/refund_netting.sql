WITH bills AS (SELECT *, TRY_CAST(total_amount AS DECIMAL(18, 2)) AS amount FROM yellow_trips)
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
       (abs(amount) * 100)::BIGINT AS amount_cents,
       count(*) FILTER (amount > 0) AS n_charges,
       count(*) FILTER (amount < 0) AS n_refunds,
       least(n_charges, n_refunds) AS n_cancelled,
       n_refunds - n_cancelled AS n_orphans,
       sum(amount)::DOUBLE AS net_amount
FROM bills
GROUP BY 1, 2, 3, 4, 5, 6
HAVING n_refunds > 0
