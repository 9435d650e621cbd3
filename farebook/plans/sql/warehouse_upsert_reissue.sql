WITH issued AS (
    SELECT *, 1 AS issue_no FROM yellow_trips
    UNION ALL BY NAME
    SELECT * FROM yellow_reissues
),
latest AS (SELECT file_month, max(issue_no) AS issue_no FROM trip_files GROUP BY file_month),
current_trips AS (
    SELECT issued.*
    FROM issued LEFT JOIN latest USING (file_month)
    WHERE issued.issue_no = coalesce(latest.issue_no, 1)
),
earlier AS (
    SELECT file_month,
           day(tpep_pickup_datetime)::INT AS day,
           sum(TRY_CAST(total_amount AS DECIMAL(18, 2)))::DOUBLE AS sum_amount_by_day
    FROM yellow_trips
    WHERE tpep_pickup_datetime IS NOT NULL
    GROUP BY ALL
),
later AS (
    SELECT file_month,
           day(tpep_pickup_datetime)::INT AS day,
           sum(TRY_CAST(total_amount AS DECIMAL(18, 2)))::DOUBLE AS sum_amount_by_day
    FROM current_trips
    WHERE tpep_pickup_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT file_month, day,
       earlier.sum_amount_by_day AS old_amount, later.sum_amount_by_day AS new_amount,
       CASE WHEN earlier.day IS NULL THEN 'inserted'
            WHEN later.day IS NULL THEN 'deleted'
            WHEN old_amount IS NOT DISTINCT FROM new_amount THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM earlier FULL JOIN later USING (file_month, day)
