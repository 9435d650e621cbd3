SELECT file_month, day(tpep_pickup_datetime)::INT AS day,
       row_number() OVER (
           PARTITION BY file_month, day(tpep_pickup_datetime)
           ORDER BY total_amount DESC, tpep_pickup_datetime, tpep_dropoff_datetime NULLS LAST,
                    vendorid NULLS LAST, pulocationid NULLS LAST, dolocationid NULLS LAST
       )::INT AS place,
       vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
       total_amount
FROM yellow_trips
WHERE tpep_pickup_datetime IS NOT NULL AND isfinite(total_amount)
QUALIFY place <= 5
