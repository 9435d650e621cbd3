WITH gaps AS (
    SELECT file_month, vendorid,
           TRY_CAST(total_amount AS DECIMAL(18, 2))
           - coalesce(TRY_CAST(fare_amount AS DECIMAL(18, 2)), 0)
           - coalesce(TRY_CAST(extra AS DECIMAL(18, 2)), 0)
           - coalesce(TRY_CAST(mta_tax AS DECIMAL(18, 2)), 0)
           - coalesce(TRY_CAST(tip_amount AS DECIMAL(18, 2)), 0)
           - coalesce(TRY_CAST(tolls_amount AS DECIMAL(18, 2)), 0)
           - coalesce(TRY_CAST(improvement_surcharge AS DECIMAL(18, 2)), 0)
           - coalesce(TRY_CAST(congestion_surcharge AS DECIMAL(18, 2)), 0)
           - coalesce(TRY_CAST(airport_fee AS DECIMAL(18, 2)), 0) AS gap
    FROM yellow_trips
)
SELECT file_month, vendorid, count(*) - count(gap) AS n_unchecked,
       count(*) FILTER (gap = 0) AS n_equal,
       count(*) FILTER (gap > 0) AS n_over,
       count(*) FILTER (gap < 0) AS n_under,
       sum(gap)::DOUBLE AS net_gap, max(abs(gap))::DOUBLE AS max_gap
FROM gaps
GROUP BY ALL
