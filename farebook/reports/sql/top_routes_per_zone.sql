SELECT pulocationid,
       row_number() OVER (PARTITION BY pulocationid ORDER BY count(*) DESC, dolocationid)::INT
           AS place,
       dolocationid, zone_name AS dropoff_zone, count(*) AS n_trips,
       count(*) / sum(count(*)) OVER (PARTITION BY pulocationid) AS share_of_zone,
       sum(TRY_CAST(total_amount AS DECIMAL(18, 2)))::DOUBLE AS amount
FROM yellow_trips LEFT JOIN taxi_zones ON locationid = dolocationid
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid, zone_name
QUALIFY place <= 3
