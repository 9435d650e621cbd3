WITH RECURSIVE trip_keys AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY tpep_pickup_datetime, tpep_dropoff_datetime) AS id
    FROM (
        SELECT DISTINCT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
                        pulocationid, dolocationid
        FROM yellow_trips
    )
    WHERE vendorid IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
      AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
),
links AS MATERIALIZED (
    SELECT one.id, other.id AS partner
    FROM trip_keys AS one JOIN trip_keys AS other USING (vendorid, pulocationid, dolocationid)
    WHERE abs(epoch(one.tpep_pickup_datetime) - epoch(other.tpep_pickup_datetime)) <= 5
      AND abs(epoch(one.tpep_dropoff_datetime) - epoch(other.tpep_dropoff_datetime)) <= 5
      AND one.id <> other.id
),
reached (id, origin) AS (
    SELECT id, id FROM links GROUP BY id HAVING id < min(partner)
    UNION
    SELECT partner, origin FROM reached JOIN links USING (id)
),
clusters AS (SELECT id, min(origin) AS origin FROM reached GROUP BY id)
SELECT member.* EXCLUDE (id),
       kept.tpep_pickup_datetime AS kept_pickup, kept.tpep_dropoff_datetime AS kept_dropoff,
       count(*) OVER (PARTITION BY origin) AS cluster_size
FROM clusters
JOIN trip_keys AS member USING (id)
JOIN trip_keys AS kept ON kept.id = origin
