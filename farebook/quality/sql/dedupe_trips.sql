SELECT * EXCLUDE (file_month), min(file_month) AS file_month,
       count(*) AS n_copies, count(DISTINCT file_month) AS n_file_months
FROM yellow_trips
GROUP BY ALL
