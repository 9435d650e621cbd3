SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
       tpep_pickup_datetime::DATE AS pickup_date,
       epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime) AS duration_seconds,
       origin.borough AS pickup_borough, origin.zone_name AS pickup_zone,
       destination.borough AS dropoff_borough, destination.zone_name AS dropoff_zone,
       coalesce(origin.service_zone = 'Airport' OR destination.service_zone = 'Airport', false)
           AS is_airport,
       total_amount
FROM yellow_trips
LEFT JOIN taxi_zones AS origin ON origin.locationid = pulocationid
LEFT JOIN taxi_zones AS destination ON destination.locationid = dolocationid
