-- DuckDB reads a repeated hour as its later instant. The earlier one is an hour before, if the
-- clocks showed the same then.
WITH later AS (
    SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
           timezone('America/New_York', tpep_pickup_datetime) AS pickup,
           timezone('America/New_York', tpep_dropoff_datetime) AS dropoff
    FROM yellow_trips
),
earlier AS (
    SELECT *,
           if(timezone('America/New_York', pickup - INTERVAL 1 HOUR) = tpep_pickup_datetime,
              pickup - INTERVAL 1 HOUR, pickup) AS first_pickup,
           if(timezone('America/New_York', dropoff - INTERVAL 1 HOUR) = tpep_dropoff_datetime,
              dropoff - INTERVAL 1 HOUR, dropoff) AS first_dropoff
    FROM later
)
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
       timezone('UTC', first_pickup) AS pickup_utc,
       timezone('UTC', if(first_dropoff < first_pickup, dropoff, first_dropoff)) AS dropoff_utc,
       epoch(dropoff_utc) - epoch(pickup_utc) AS elapsed_seconds
FROM earlier
