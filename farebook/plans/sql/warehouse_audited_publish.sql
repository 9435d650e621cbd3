WITH RECURSIVE offers AS (
    SELECT file_month, issue_no, count(is_trip) AS n_trips,
           count(*) FILTER (strftime(tpep_pickup_datetime, '%Y-%m') = file_month) AS n_in_month,
           count(DISTINCT day(tpep_pickup_datetime)) AS n_days,
           sum(TRY_CAST(total_amount AS DECIMAL(18, 2)))
               FILTER (tpep_pickup_datetime IS NOT NULL)::DOUBLE AS amount,
           row_number() OVER (PARTITION BY file_month ORDER BY issue_no) AS turn
    FROM trip_files
    LEFT JOIN (SELECT *, 1 AS issue_no, true AS is_trip FROM yellow_trips
               UNION ALL BY NAME SELECT *, true AS is_trip FROM yellow_reissues)
        USING (file_month, issue_no)
    GROUP BY file_month, issue_no
), judged AS (
    SELECT file_month, 0::BIGINT AS turn, '' AS outcome, NULL::INT AS live_issue, 0::BIGINT AS n_live
    FROM offers WHERE turn = 1
    UNION ALL
    SELECT file_month, offers.turn,
           CASE WHEN n_trips = 0 THEN 'withdrawn' WHEN 2 * n_in_month < n_trips THEN 'mislabelled'
                WHEN 2 * n_trips < n_live THEN 'short' ELSE 'loaded' END AS verdict,
           if(verdict IN ('withdrawn', 'loaded'), issue_no, live_issue),
           if(verdict IN ('withdrawn', 'loaded'), n_trips, n_live)
    FROM judged JOIN offers USING (file_month)
    WHERE offers.turn = judged.turn + 1
)
SELECT offers.file_month, offers.issue_no, offers.n_trips, outcome, live_issue,
       coalesce(live.n_days, 0) AS n_days, live.amount
FROM offers
JOIN judged USING (file_month, turn)
LEFT JOIN offers AS live ON live.file_month = offers.file_month AND live.issue_no = live_issue
