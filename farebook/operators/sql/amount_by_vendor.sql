SELECT vendorid AS vendor_id,
       sum(TRY_CAST(total_amount AS DECIMAL(18, 2)))::DOUBLE AS sum_amount_by_vendor
FROM yellow_trips
GROUP BY ALL
