WITH trips AS (
    SELECT tpep_pickup_datetime::DATE AS pickup_date,
           TRY_CAST(total_amount AS DECIMAL(18, 2)) AS bill
    FROM yellow_trips
    WHERE strftime(tpep_pickup_datetime, '%Y-%m') = file_month
),
calendar AS (
    SELECT unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY))::DATE
               AS pickup_date
    FROM trips
),
daily AS (
    SELECT calendar.pickup_date, count(trips.pickup_date) AS n_trips,
           coalesce(sum(bill), 0) AS earned
    FROM calendar LEFT JOIN trips USING (pickup_date)
    GROUP BY ALL
)
SELECT pickup_date, n_trips, earned::DOUBLE AS amount,
       sum(earned) OVER (PARTITION BY date_trunc('month', pickup_date) ORDER BY pickup_date)::DOUBLE
           AS month_to_date,
       avg(earned) OVER (ORDER BY pickup_date ROWS 6 PRECEDING) AS avg_7d,
       (earned - lag(earned, 7) OVER (ORDER BY pickup_date))::DOUBLE AS week_change
FROM daily
