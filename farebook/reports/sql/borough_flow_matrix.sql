SELECT origin.borough AS pickup_borough, destination.borough AS dropoff_borough,
       count(*) AS n_trips,
       sum(TRY_CAST(total_amount AS DECIMAL(18, 2)))::DOUBLE AS amount,
       count(*) / sum(count(*)) OVER (PARTITION BY origin.borough) AS share_of_origin
FROM yellow_trips
LEFT JOIN taxi_zones AS origin ON origin.locationid = pulocationid
LEFT JOIN taxi_zones AS destination ON destination.locationid = dolocationid
GROUP BY 1, 2
