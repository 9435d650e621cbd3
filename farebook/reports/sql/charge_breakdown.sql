WITH bills AS (
    SELECT file_month, vendorid,
           coalesce(TRY_CAST(fare_amount AS DECIMAL(18, 2)), 0) AS fare,
           coalesce(TRY_CAST(mta_tax AS DECIMAL(18, 2)), 0) AS tax,
           coalesce(TRY_CAST(tip_amount AS DECIMAL(18, 2)), 0) AS tip,
           coalesce(TRY_CAST(tolls_amount AS DECIMAL(18, 2)), 0) AS tolls,
           TRY_CAST(total_amount AS DECIMAL(18, 2)) - fare - tax - tip - tolls AS other
    FROM yellow_trips
    WHERE isfinite(total_amount)
)
SELECT file_month, vendorid, component, count(*) FILTER (amount > 0) AS n_charged,
       coalesce(sum(amount) FILTER (amount > 0), 0)::DOUBLE AS charged,
       coalesce(sum(amount) FILTER (amount < 0), 0)::DOUBLE AS refunded,
       sum(amount)::DOUBLE AS net
FROM bills UNPIVOT (amount FOR component IN (fare, tax, tip, tolls, other))
GROUP BY ALL
