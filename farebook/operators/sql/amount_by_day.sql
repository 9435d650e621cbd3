SELECT day(tpep_pickup_datetime)::INT AS day,
       sum(TRY_CAST(total_amount AS DECIMAL(18, 2)))::DOUBLE AS sum_amount_by_day
FROM yellow_trips
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY ALL
