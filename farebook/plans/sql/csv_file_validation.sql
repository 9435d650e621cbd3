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
    SELECT file_name, line_no, missing,
           CASE WHEN line_no <= 1 THEN NULL
                WHEN coalesce(trim(line_text, ' ' || chr(13)), '') = '' THEN 'blank'
                WHEN line_text = header THEN 'header'
                WHEN len(string_split(line_text, ',')) <> len(names) THEN 'malformed'
                ELSE 'good' END AS kind
    FROM trip_csv_lines JOIN checked USING (file_name)
)
SELECT file_name, len(missing) = 0 AS accepted,
       coalesce(array_to_string(missing, ','), '') AS missing_columns,
       count(*) FILTER (line_no > 1) AS n_lines,
       count(*) FILTER (kind = 'blank') AS n_blank,
       count(*) FILTER (kind = 'header') AS n_header,
       count(*) FILTER (kind = 'malformed') AS n_malformed,
       count(*) FILTER (kind = 'good') AS n_good
FROM lines
GROUP BY file_name, missing
