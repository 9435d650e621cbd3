WITH headers AS (
    SELECT file_name, max(line_text) FILTER (line_no = 1) AS header
    FROM trip_csv_lines
    GROUP BY file_name
),
files AS (
    SELECT file_name, header,
           translate(header, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
           coalesce([trim(part, ' ' || chr(13)) FOR part IN string_split(lowered, ',')], [])
               AS names
    FROM headers
),
checked AS (
    SELECT *,
           list_filter(['vendorid', 'tpep_pickup_datetime', 'tpep_dropoff_datetime',
                        'passenger_count', 'trip_distance', 'payment_type', 'fare_amount',
                        'mta_tax', 'tip_amount', 'tolls_amount', 'total_amount'],
                       lambda wanted: NOT list_contains(names, wanted)) AS missing
    FROM files
),
lines AS (
    SELECT file_name, line_no, names,
           [trim(part, ' ' || chr(13)) FOR part IN string_split(line_text, ',')] AS fields
    FROM trip_csv_lines JOIN checked USING (file_name)
    WHERE len(missing) = 0 AND line_no > 1 AND line_text <> header
),
readable AS (
    SELECT file_name, line_no, names,
           [if(regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?'), field, NULL) FOR field IN fields]
               AS numbers,
           [if(len(field) = 19 AND TRY_CAST(field AS TIMESTAMP)::VARCHAR = field, field, NULL)
               FOR field IN fields] AS times
    FROM lines
    WHERE len(fields) = len(names)
)
SELECT file_name, line_no,
       TRY_CAST(split_part(numbers[list_position(names, 'vendorid')], '.', 1) AS BIGINT)
           AS vendor_id,
       times[list_position(names, 'tpep_pickup_datetime')]::TIMESTAMP AS pickup_datetime,
       times[list_position(names, 'tpep_dropoff_datetime')]::TIMESTAMP AS dropoff_datetime,
       TRY_CAST(split_part(numbers[list_position(names, 'passenger_count')], '.', 1) AS INT)
           AS passenger_count,
       numbers[list_position(names, 'trip_distance')]::DOUBLE AS trip_distance,
       TRY_CAST(split_part(numbers[list_position(names, 'payment_type')], '.', 1) AS INT)
           AS payment_type,
       numbers[list_position(names, 'fare_amount')]::DOUBLE AS fare_amount,
       numbers[list_position(names, 'mta_tax')]::DOUBLE AS mta_tax,
       numbers[list_position(names, 'tip_amount')]::DOUBLE AS tip_amount,
       numbers[list_position(names, 'tolls_amount')]::DOUBLE AS tolls_amount,
       numbers[list_position(names, 'total_amount')]::DOUBLE AS total_amount,
       day(pickup_datetime)::INT AS pickup_day,
       day(dropoff_datetime)::INT AS dropoff_day
FROM readable
