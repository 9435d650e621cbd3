SELECT 'raw' AS stage, count(*) AS n_rows, 20 AS n_columns FROM yellow_trips
UNION ALL SELECT 'projected', count(*), 11 FROM yellow_trips
UNION ALL SELECT 'transformed', count(*), 13 FROM yellow_trips
UNION ALL SELECT 'computed', count(DISTINCT day(tpep_pickup_datetime)), 2 FROM yellow_trips
