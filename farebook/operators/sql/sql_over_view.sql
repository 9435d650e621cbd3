WITH vendor_days AS (
    SELECT vendorid, day(tpep_dropoff_datetime)::INT AS day,
           sum(TRY_CAST(fare_amount AS DECIMAL(18, 2))) AS fares
    FROM yellow_trips
    GROUP BY ALL
)
SELECT day, sum(fares)::DOUBLE AS sum_amount_by_day, count(*) AS n_vendors,
       max(fares)::DOUBLE AS top_vendor_amount
FROM vendor_days
WHERE day BETWEEN 5 AND 25
GROUP BY day
