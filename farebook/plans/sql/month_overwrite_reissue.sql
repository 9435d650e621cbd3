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
)
SELECT * FROM current_trips
