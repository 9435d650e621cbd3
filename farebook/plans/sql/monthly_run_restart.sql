SELECT file_month, unnest(['ingest', 'transform']) AS stage, 1 AS finished_in_run,
       count(*) AS n_rows,
       sum(TRY_CAST(total_amount AS DECIMAL(18, 2)))::DOUBLE AS amount
FROM yellow_trips
GROUP BY file_month
UNION ALL
SELECT file_month, unnest(['compute', 'load']), 2,
       count(DISTINCT day(tpep_pickup_datetime)),
       (sum(TRY_CAST(total_amount AS DECIMAL(18, 2)))
           FILTER (tpep_pickup_datetime IS NOT NULL))::DOUBLE
FROM yellow_trips
GROUP BY file_month
