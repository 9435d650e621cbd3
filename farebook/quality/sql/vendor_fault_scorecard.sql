WITH tested AS (
    SELECT file_month, vendorid, total_amount,
           vendorid IS NULL AS bad_vendor,
           tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL AS bad_time,
           epoch(tpep_dropoff_datetime - tpep_pickup_datetime) NOT BETWEEN 1 AND 21600
               AS bad_duration,
           strftime(tpep_pickup_datetime, '%Y-%m') <> file_month AS bad_month,
           passenger_count NOT IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9) AS bad_passengers,
           (trip_distance BETWEEN 0 AND 500) IS NOT TRUE AS bad_distance,
           isfinite(total_amount) IS NOT TRUE AS bad_amount,
           bad_vendor OR bad_time OR bad_duration OR bad_month OR bad_passengers OR bad_distance
               OR bad_amount AS is_faulty
    FROM yellow_trips
)
SELECT file_month, vendorid,
       count(*) AS n_trips,
       count(*) FILTER (is_faulty) AS n_faulty,
       n_faulty / n_trips AS faulty_share,
       coalesce(sum(TRY_CAST(total_amount AS DECIMAL(18, 2))) FILTER (is_faulty), 0)::DOUBLE
           AS faulty_amount,
       count(*) FILTER (bad_vendor) AS n_bad_vendor,
       count(*) FILTER (bad_time) AS n_bad_time,
       count(*) FILTER (bad_duration) AS n_bad_duration,
       count(*) FILTER (bad_month) AS n_bad_month,
       count(*) FILTER (bad_passengers) AS n_bad_passengers,
       count(*) FILTER (bad_distance) AS n_bad_distance,
       count(*) FILTER (bad_amount) AS n_bad_amount
FROM tested
GROUP BY file_month, vendorid
