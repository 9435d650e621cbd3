WITH bills AS (
    SELECT tpep_pickup_datetime::DATE AS pickup_date, coalesce(payment_type, 0) AS code,
           TRY_CAST(total_amount AS DECIMAL(18, 2)) AS amount
    FROM yellow_trips
    WHERE tpep_pickup_datetime IS NOT NULL
)
SELECT pickup_date, count(*) AS n_trips,
       coalesce(sum(amount) FILTER (code = 1), 0)::DOUBLE AS card_amount,
       coalesce(sum(amount) FILTER (code = 2), 0)::DOUBLE AS cash_amount,
       coalesce(sum(amount) FILTER (code = 3), 0)::DOUBLE AS no_charge_amount,
       coalesce(sum(amount) FILTER (code = 4), 0)::DOUBLE AS dispute_amount,
       coalesce(sum(amount) FILTER (code NOT BETWEEN 1 AND 4), 0)::DOUBLE AS other_amount,
       avg((code = 1)::INT) AS card_trip_share
FROM bills
GROUP BY ALL
