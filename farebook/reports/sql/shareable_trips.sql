WITH trips AS (
    SELECT DISTINCT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
                    pulocationid, dolocationid
    FROM yellow_trips
    WHERE vendorid IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
      AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
),
partners AS (
    SELECT one.*, count(*) - 1 AS n_partners
    FROM trips AS one JOIN trips AS other USING (pulocationid, dolocationid)
    WHERE abs(epoch(one.tpep_pickup_datetime) - epoch(other.tpep_pickup_datetime)) <= 300
    GROUP BY ALL
)
SELECT pulocationid, count(*) AS n_trips, (sum(n_partners) // 2)::BIGINT AS n_pairs,
       count(*) FILTER (n_partners > 0) AS n_shareable, n_shareable / n_trips AS shareable_share
FROM partners
GROUP BY pulocationid
