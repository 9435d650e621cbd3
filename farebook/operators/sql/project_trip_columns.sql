SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
       passenger_count, trip_distance, payment_type,
       fare_amount, mta_tax, tip_amount, tolls_amount, total_amount
FROM yellow_trips
