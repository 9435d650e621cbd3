WITH latest AS (
    SELECT * FROM trip_amendments
    WHERE vendorid IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
      AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
                     pulocationid, dolocationid
        ORDER BY amended_at DESC NULLS LAST, amendment_id DESC
    ) = 1
)
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
       coalesce(latest.payment_type, trip.payment_type) AS payment_type,
       coalesce(latest.tip_amount, trip.tip_amount) AS tip_amount,
       coalesce(latest.total_amount, trip.total_amount) AS total_amount,
       file_month, amendment_id
FROM yellow_trips AS trip
FULL JOIN latest
    USING (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid)
WHERE change_kind IS DISTINCT FROM 'void'
