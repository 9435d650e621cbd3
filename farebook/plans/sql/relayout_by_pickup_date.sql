SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS n_trips,
       count(DISTINCT file_month) AS n_file_months, max(file_month) AS last_file_month,
       sum(TRY_CAST(total_amount AS DECIMAL(18, 2)))::DOUBLE AS amount
FROM yellow_trips
GROUP BY ALL
