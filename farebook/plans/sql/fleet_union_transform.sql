WITH fleets AS (
    SELECT 'yellow' AS fleet, * FROM yellow_trips
    UNION ALL BY NAME
    SELECT 'green' AS fleet, *,
           lpep_pickup_datetime AS tpep_pickup_datetime,
           lpep_dropoff_datetime AS tpep_dropoff_datetime
    FROM green_trips
)
SELECT fleet,
       vendorid AS vendor_id,
       tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime,
       TRY_CAST(trunc(passenger_count) AS INT) AS passenger_count,
       trip_distance,
       TRY_CAST(trunc(payment_type) AS INT) AS payment_type,
       fare_amount, mta_tax, tip_amount, tolls_amount, total_amount,
       day(tpep_pickup_datetime)::INT AS pickup_day,
       day(tpep_dropoff_datetime)::INT AS dropoff_day,
       file_month
FROM fleets
