SELECT DISTINCT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
                payment_type, total_amount
FROM yellow_trips
