WITH daily AS (
    SELECT pulocationid, tpep_pickup_datetime::DATE AS pickup_date, count(*) AS n
    FROM yellow_trips
    WHERE strftime(tpep_pickup_datetime, '%Y-%m') = file_month AND pulocationid IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT pulocationid,
           unnest((SELECT generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY)
                   FROM daily))::DATE AS pickup_date
    FROM (SELECT DISTINCT pulocationid FROM daily)
),
filled AS (
    SELECT pulocationid, pickup_date, coalesce(n, 0) AS n_trips
    FROM calendar LEFT JOIN daily USING (pulocationid, pickup_date)
),
compared AS (
    SELECT *, (lag(n_trips, 7) OVER dates + lag(n_trips, 14) OVER dates
               + lag(n_trips, 21) OVER dates + lag(n_trips, 28) OVER dates) / 4 AS expected
    FROM filled
    WINDOW dates AS (PARTITION BY pulocationid ORDER BY pickup_date)
)
SELECT *, (n_trips - expected) / sqrt(expected + 1) AS score FROM compared WHERE abs(score) > 3
