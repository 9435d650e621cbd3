WITH trips AS (
    SELECT tpep_pickup_datetime::DATE AS pickup_date, (file_month || '-01')::DATE AS first_day,
           pickup_date < first_day AS late, TRY_CAST(total_amount AS DECIMAL(18, 2)) AS amount
    FROM yellow_trips
)
SELECT pickup_date,
       count(*) FILTER (NOT late) AS n_on_time,
       coalesce(sum(amount) FILTER (NOT late), 0)::DOUBLE AS on_time_amount,
       count(*) FILTER (late) AS n_late,
       coalesce(sum(amount) FILTER (late), 0)::DOUBLE AS late_amount
FROM trips
WHERE pickup_date <= last_day(first_day)
GROUP BY ALL
