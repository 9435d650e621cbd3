SELECT file_month, date_trunc('month', tpep_pickup_datetime)::DATE AS trip_month,
       date_diff('month', trip_month, (file_month || '-01')::DATE)::INT AS months_late,
       count(*) AS n_trips,
       count(*) / sum(count(*)) OVER (PARTITION BY file_month) AS share_of_file,
       sum(TRY_CAST(total_amount AS DECIMAL(18, 2)))::DOUBLE AS amount
FROM yellow_trips
GROUP BY 1, 2
