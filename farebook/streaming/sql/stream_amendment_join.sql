SELECT amendment_id, change_kind, trip.file_month IS NOT NULL AS matched, trip.file_month,
       trip.total_amount AS old_total, change.total_amount AS new_total
FROM (SELECT DISTINCT * FROM trip_amendments) AS change
LEFT JOIN yellow_trips AS trip
    ON trip.vendorid = change.vendorid
   AND trip.tpep_pickup_datetime = change.tpep_pickup_datetime
   AND trip.tpep_dropoff_datetime = change.tpep_dropoff_datetime
   AND trip.pulocationid = change.pulocationid
   AND trip.dolocationid = change.dolocationid
   AND epoch(received_at) - epoch(trip.tpep_dropoff_datetime) BETWEEN 0 AND 7 * 86400
