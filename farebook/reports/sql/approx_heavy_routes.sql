SELECT pulocationid, dolocationid, count(*) AS est_trips, sum(count(*)) OVER ()::BIGINT AS n_total
FROM yellow_trips
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY 1, 2
QUALIFY est_trips * 500 >= n_total
