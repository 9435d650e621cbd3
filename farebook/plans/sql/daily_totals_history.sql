WITH issued AS (
    SELECT *, 1 AS issue_no FROM yellow_trips
    UNION ALL BY NAME
    SELECT * FROM yellow_reissues
),
totals AS (
    SELECT file_month, issue_no,
           day(tpep_pickup_datetime)::INT AS day,
           sum(TRY_CAST(total_amount AS DECIMAL(18, 2)))::DOUBLE AS sum_amount_by_day
    FROM issued
    WHERE tpep_pickup_datetime IS NOT NULL
    GROUP BY ALL
),
states AS (
    SELECT file_month, day, issue_no, published_at, sum_amount_by_day,
           totals.day IS NOT NULL AS present
    FROM trip_files
    JOIN (SELECT DISTINCT file_month, day FROM totals) USING (file_month)
    LEFT JOIN totals USING (file_month, issue_no, day)
),
changes AS (
    SELECT * FROM states
    WINDOW issues AS (PARTITION BY file_month, day ORDER BY issue_no)
    QUALIFY present IS DISTINCT FROM lag(present) OVER issues
         OR sum_amount_by_day IS DISTINCT FROM lag(sum_amount_by_day) OVER issues
)
SELECT file_month, day, issue_no AS from_issue, sum_amount_by_day, published_at AS valid_from,
       lead(published_at) OVER (PARTITION BY file_month, day ORDER BY issue_no) AS valid_to
FROM changes
QUALIFY present
