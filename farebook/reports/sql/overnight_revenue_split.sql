WITH trips AS (
    SELECT tpep_pickup_datetime::DATE AS starts, tpep_dropoff_datetime::DATE AS ends,
           (TRY_CAST(total_amount AS DECIMAL(18, 2)) * 100)::BIGINT AS cents,
           date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS seconds,
           date_diff('second', ends::TIMESTAMP, tpep_dropoff_datetime) AS after_midnight
    FROM yellow_trips
    WHERE isfinite(total_amount) AND seconds BETWEEN 1 AND 86400
),
shared AS (SELECT *, if(starts = ends, 0, cents * after_midnight // seconds) AS later FROM trips),
bookings AS (
    SELECT starts AS trip_date, starts < ends AS overnight, cents AS first, 0 AS last,
           cents - later AS part
    FROM shared
    UNION ALL
    SELECT ends, false, 0, cents, later FROM shared
)
SELECT trip_date, count(*) FILTER (overnight) AS n_overnight,
       sum(first) / 100 AS by_pickup, sum(last) / 100 AS by_dropoff, sum(part) / 100 AS prorated
FROM bookings
GROUP BY ALL
