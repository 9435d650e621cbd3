SELECT hour(tpep_pickup_datetime)::INT AS pickup_hour, count(*) AS n_trips,
       avg((tip_amount > 0)::INT) AS tipped_share,
       sum(tip_amount) / sum(fare_amount) AS pooled_rate,
       quantile_cont(tip_amount / fare_amount, 0.5) AS median_rate,
       quantile_cont(tip_amount / fare_amount, 0.9) AS p90_rate
FROM yellow_trips
WHERE payment_type = 1 AND tpep_pickup_datetime IS NOT NULL
  AND isfinite(fare_amount) AND fare_amount > 0 AND isfinite(tip_amount) AND tip_amount >= 0
GROUP BY ALL
