WITH timed AS (
    SELECT *, epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime) AS seconds
    FROM yellow_trips
)
SELECT file_month, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
       passenger_count, trip_distance, total_amount,
       concat_ws(',',
           CASE WHEN vendorid IS NULL THEN 'vendor' END,
           CASE WHEN seconds IS NULL THEN 'time' END,
           CASE WHEN seconds <= 0 OR seconds > 21600 THEN 'duration' END,
           CASE WHEN strftime(tpep_pickup_datetime, '%Y-%m') <> file_month THEN 'month' END,
           CASE WHEN passenger_count NOT IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9) THEN 'passengers' END,
           CASE WHEN (trip_distance BETWEEN 0 AND 500) IS NOT TRUE THEN 'distance' END,
           CASE WHEN isfinite(total_amount) IS NOT TRUE THEN 'amount' END
       ) AS reasons
FROM timed
WHERE reasons <> ''
