WITH trips AS (
    SELECT DISTINCT vendorid, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff,
                    pulocationid, dolocationid
    FROM yellow_trips
    WHERE epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime) BETWEEN 1 AND 86400
),
moments AS (SELECT pickup AS moment FROM trips UNION SELECT dropoff::DATE::TIMESTAMP FROM trips),
counted AS (
    SELECT moment::DATE AS trip_date, count(*) AS peak_trips, moment AS peak_at
    FROM moments JOIN trips ON pickup <= moment AND moment < dropoff
    GROUP BY moment
)
SELECT * FROM counted
QUALIFY row_number() OVER (PARTITION BY trip_date ORDER BY peak_trips DESC, peak_at) = 1
