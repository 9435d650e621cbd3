WITH yellow AS (
    SELECT file_month, pulocationid, count(*) AS n,
           sum(TRY_CAST(total_amount AS DECIMAL(18, 2)))::DOUBLE AS amount
    FROM yellow_trips
    GROUP BY ALL
),
green AS (
    SELECT file_month, pulocationid, count(*) AS n,
           sum(TRY_CAST(total_amount AS DECIMAL(18, 2)))::DOUBLE AS amount
    FROM green_trips
    GROUP BY ALL
)
SELECT coalesce(yellow.file_month, green.file_month) AS file_month,
       coalesce(yellow.pulocationid, green.pulocationid) AS pulocationid,
       borough, coalesce(yellow.n, 0) AS n_yellow, coalesce(green.n, 0) AS n_green,
       yellow.amount AS yellow_amount, green.amount AS green_amount,
       n_green / (n_yellow + n_green) AS green_share
FROM yellow
FULL JOIN green
    ON yellow.file_month = green.file_month
   AND yellow.pulocationid IS NOT DISTINCT FROM green.pulocationid
LEFT JOIN taxi_zones ON locationid = coalesce(yellow.pulocationid, green.pulocationid)
