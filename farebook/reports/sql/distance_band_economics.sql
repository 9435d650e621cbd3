WITH timed AS (
    SELECT *, epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime) AS seconds
    FROM yellow_trips
)
SELECT list_max([miles FOR miles IN [0, 1, 2, 5, 10, 20] IF miles <= trip_distance]) AS band_from,
       CASE WHEN trunc(passenger_count) = 1 THEN 'solo'
            WHEN trunc(passenger_count) BETWEEN 2 AND 9 THEN 'group'
            ELSE 'unknown' END AS party,
       count(*) AS n_trips, avg(fare_amount) AS avg_fare,
       sum(fare_amount) / sum(trip_distance) AS fare_per_mile,
       sum(fare_amount) / sum(seconds / 3600) AS fare_per_hour,
       sum(trip_distance) / sum(seconds / 3600) AS mph
FROM timed
WHERE trip_distance > 0 AND trip_distance <= 500 AND isfinite(fare_amount) AND fare_amount > 0
  AND seconds BETWEEN 60 AND 21600
GROUP BY 1, 2
