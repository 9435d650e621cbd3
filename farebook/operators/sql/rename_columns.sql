SELECT vendorid AS vendor_id,
       tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime,
       passenger_count, trip_distance, payment_type,
       fare_amount, mta_tax, tip_amount, tolls_amount, total_amount
FROM yellow_trips
