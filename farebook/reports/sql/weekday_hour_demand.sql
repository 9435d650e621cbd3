WITH trips AS (
    SELECT *, tpep_pickup_datetime::DATE AS pickup_date,
           isodow(tpep_pickup_datetime) AS weekday, hour(tpep_pickup_datetime) AS pickup_hour
    FROM yellow_trips
    WHERE strftime(tpep_pickup_datetime, '%Y-%m') = file_month
),
calendar AS (
    SELECT unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY)) AS day
    FROM trips
),
weekdays AS (SELECT isodow(day) AS weekday, count(*) AS n_dates FROM calendar GROUP BY ALL),
week AS (SELECT (range // 24 + 1)::INT AS weekday, (range % 24)::INT AS pickup_hour FROM range(168))
SELECT week.*, count(pickup_date) AS n_trips,
       coalesce(sum(trunc(passenger_count))
           FILTER (trunc(passenger_count) BETWEEN 1 AND 9), 0)::BIGINT
           AS n_riders,
       coalesce(sum(TRY_CAST(total_amount AS DECIMAL(18, 2))), 0)::DOUBLE AS amount,
       count(pickup_date) / any_value(n_dates) AS trips_per_date
FROM week LEFT JOIN trips USING (weekday, pickup_hour) LEFT JOIN weekdays USING (weekday)
GROUP BY ALL
