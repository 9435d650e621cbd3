SELECT TRY_CAST(trunc(passenger_count) AS INT) AS passenger_count,
       TRY_CAST(payment_type AS INT) AS payment_type
FROM yellow_trips
