WITH months AS (
    SELECT file_month, lag(file_month) OVER (ORDER BY file_month) AS previous_month
    FROM (SELECT DISTINCT file_month FROM yellow_trips)
    QUALIFY previous_month IS NOT NULL
),
cells AS (
    SELECT file_month AS filed,
           unnest(['trip_distance', 'fare_amount', 'tip_amount', 'total_amount']) AS column_name,
           unnest([trip_distance, fare_amount, tip_amount, total_amount]) AS x
    FROM yellow_trips
),
counted AS (
    SELECT file_month, column_name, previous_month, x,
           count(*) FILTER (isfinite(x) AND filed = file_month) AS n_now,
           count(*) FILTER (isfinite(x) AND filed = previous_month) AS n_before
    FROM (SELECT *, unnest([file_month, previous_month]) AS filed FROM months)
    JOIN cells USING (filed)
    GROUP BY file_month, column_name, previous_month, x
),
compared AS (
    SELECT file_month, column_name, previous_month,
           (sum(n_now) OVER all_values)::BIGINT AS n_values,
           (sum(n_before) OVER all_values)::BIGINT AS n_previous,
           sum(n_now) OVER up_to_x / nullif(n_values, 0) AS share_now,
           sum(n_before) OVER up_to_x / nullif(n_previous, 0) AS share_before
    FROM counted
    WINDOW all_values AS (PARTITION BY file_month, column_name),
           up_to_x AS (PARTITION BY file_month, column_name ORDER BY x)
)
SELECT file_month, column_name, previous_month, n_values, n_previous,
       max(abs(share_now - share_before)) AS distance
FROM compared
GROUP BY file_month, column_name, previous_month, n_values, n_previous
