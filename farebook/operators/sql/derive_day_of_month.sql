SELECT tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime,
       day(tpep_pickup_datetime)::INT AS pickup_day,
       day(tpep_dropoff_datetime)::INT AS dropoff_day
FROM yellow_trips
