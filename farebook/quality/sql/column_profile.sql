WITH cells AS (
    SELECT file_month, column_name, value::VARCHAR AS label, value::DOUBLE AS number
    FROM yellow_trips UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        vendorid, ratecodeid, pulocationid, dolocationid, payment_type
    ))
    UNION ALL
    SELECT file_month, column_name, if(value = 0, '0', value::VARCHAR), value
    FROM yellow_trips UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
        improvement_surcharge, total_amount, congestion_surcharge, airport_fee
    ))
    UNION ALL
    SELECT file_month, column_name, value::VARCHAR, epoch(value)
    FROM yellow_trips UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        tpep_pickup_datetime, tpep_dropoff_datetime
    ))
    UNION ALL
    SELECT file_month, 'store_and_fwd_flag', store_and_fwd_flag, NULL FROM yellow_trips
)
SELECT file_month, column_name, count(*) AS n_rows,
       count(*) - count(label) AS n_null,
       count(*) FILTER (NOT isfinite(number)) AS n_nonfinite,
       count(DISTINCT label) FILTER (isfinite(number) IS NOT FALSE) AS n_distinct,
       min(number) FILTER (isfinite(number)) AS min_value,
       max(number) FILTER (isfinite(number)) AS max_value
FROM cells
GROUP BY ALL
