SELECT grouping(file_month, vendorid, payment_type)::INT AS rollup_level,
       file_month, vendorid, payment_type, count(*) AS n_trips,
       sum(TRY_CAST(total_amount AS DECIMAL(18, 2)))::DOUBLE AS amount,
       sum(TRY_CAST(tip_amount AS DECIMAL(18, 2)))::DOUBLE AS tips,
       avg(TRY_CAST(total_amount AS DECIMAL(18, 2))) AS avg_amount,
       count(DISTINCT pulocationid) AS n_zones
FROM yellow_trips
GROUP BY CUBE (file_month, vendorid, payment_type)
HAVING n_trips > 0
