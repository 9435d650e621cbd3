WITH issued AS (
    SELECT *, 1 AS issue_no FROM yellow_trips
    UNION ALL BY NAME
    SELECT * FROM yellow_reissues
),
seen AS (SELECT file_month, issue_no, published_at::DATE + 1 AS run_date FROM trip_files),
loads AS (
    SELECT * FROM seen
    WHERE NOT EXISTS (
        SELECT 1 FROM seen AS newer
        WHERE newer.file_month = seen.file_month AND newer.issue_no > seen.issue_no
          AND newer.run_date <= seen.run_date
    )
)
SELECT loads.*, count(issued.file_month) AS n_trips,
       count(DISTINCT day(tpep_pickup_datetime)) AS n_days,
       (sum(TRY_CAST(total_amount AS DECIMAL(18, 2)))
           FILTER (tpep_pickup_datetime IS NOT NULL))::DOUBLE
           AS amount
FROM loads LEFT JOIN issued USING (file_month, issue_no)
GROUP BY ALL
