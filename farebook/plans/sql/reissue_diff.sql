WITH issued AS (
    SELECT *, 1 AS issue_no FROM yellow_trips
    UNION ALL BY NAME
    SELECT * FROM yellow_reissues
),
latest AS (SELECT file_month, max(issue_no) AS issue_no FROM trip_files GROUP BY file_month)
SELECT issued.* EXCLUDE (issue_no),
       count(*) FILTER (issued.issue_no = 1) AS n_old,
       count(*) FILTER (issued.issue_no = latest.issue_no) AS n_new
FROM issued JOIN latest USING (file_month)
GROUP BY ALL
HAVING n_old <> n_new
