WITH totals AS (
    SELECT file_month, vendorid, (file_month || '-01')::DATE AS first_day,
           sum(TRY_CAST(total_amount AS DECIMAL(18, 2))) AS earned
    FROM yellow_trips
    GROUP BY ALL
)
SELECT own.file_month, own.vendorid, own.earned::DOUBLE AS amount,
       own.earned / nullif(sum(own.earned) OVER (PARTITION BY own.file_month), 0) AS share,
       if(own.earned IS NULL, NULL,
          rank() OVER (PARTITION BY own.file_month ORDER BY own.earned DESC NULLS LAST))::INT
           AS amount_rank,
       (own.earned - previous.earned) / nullif(previous.earned, 0) AS growth
FROM totals AS own
LEFT JOIN totals AS previous
    ON previous.vendorid IS NOT DISTINCT FROM own.vendorid
   AND previous.first_day = own.first_day - INTERVAL 1 MONTH
