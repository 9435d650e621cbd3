SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
       amendment_id, amended_at, change_kind, total_amount, note,
       count(DISTINCT amendment_id) OVER trip AS n_amendments
FROM trip_amendments
WHERE vendorid IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
  AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
WINDOW trip AS (
    PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid
)
QUALIFY row_number() OVER (trip ORDER BY amended_at DESC NULLS LAST, amendment_id DESC) = 1
