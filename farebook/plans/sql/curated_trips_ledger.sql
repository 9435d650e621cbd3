WITH latest_issues AS (
    SELECT file_month, max(issue_no) AS issue_no FROM trip_files WHERE issue_no > 1 GROUP BY 1
),
reissued AS (
    SELECT * FROM yellow_trips ANTI JOIN latest_issues USING (file_month)
    UNION ALL BY NAME
    SELECT * EXCLUDE (issue_no)
    FROM yellow_reissues SEMI JOIN latest_issues USING (file_month, issue_no)
),
deduplicated AS (
    SELECT * EXCLUDE (file_month), min(file_month) AS file_month FROM reissued GROUP BY ALL
),
changes AS (
    SELECT * FROM trip_amendments
    WHERE vendorid IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
      AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
                     pulocationid, dolocationid
        ORDER BY amended_at DESC NULLS LAST, amendment_id DESC) = 1
),
amended AS (
    SELECT file_month, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
           trip_distance, coalesce(changes.total_amount, deduplicated.total_amount) AS total_amount
    FROM deduplicated FULL JOIN changes
        USING (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid)
    WHERE change_kind IS DISTINCT FROM 'void'
),
validated AS (
    SELECT * FROM amended
    WHERE vendorid IS NOT NULL
      AND epoch(tpep_dropoff_datetime - tpep_pickup_datetime) BETWEEN 1 AND 21600
      AND strftime(tpep_pickup_datetime, '%Y-%m') = file_month
      AND coalesce(passenger_count, 0) IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9)
      AND trip_distance BETWEEN 0 AND 500
      AND isfinite(total_amount)
),
trips AS (
    SELECT 0 AS after_step, file_month, total_amount FROM yellow_trips
    UNION ALL SELECT 1, file_month, total_amount FROM reissued
    UNION ALL SELECT 2, file_month, total_amount FROM deduplicated
    UNION ALL SELECT 3, file_month, total_amount FROM amended
    UNION ALL SELECT 4, file_month, total_amount FROM validated
),
totals AS (
    SELECT file_month, step_no,
           count(*) FILTER (after_step = step_no) AS n_trips,
           coalesce(sum(TRY_CAST(total_amount AS DECIMAL(18, 2))) FILTER (after_step = step_no), 0)
               AS billed
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS step_no FROM trips)
    GROUP BY file_month, step_no
)
SELECT file_month, step_no,
       ['published', 'reissued', 'deduplicated', 'amended', 'validated'][step_no + 1] AS step,
       n_trips,
       billed::DOUBLE AS amount,
       n_trips - lag(n_trips) OVER in_order AS trips_change,
       (billed - lag(billed) OVER in_order)::DOUBLE AS amount_change
FROM totals
WINDOW in_order AS (PARTITION BY file_month ORDER BY step_no)
