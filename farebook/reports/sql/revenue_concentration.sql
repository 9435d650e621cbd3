WITH bills AS (SELECT TRY_CAST(total_amount AS DECIMAL(18, 2)) AS bill FROM yellow_trips),
placed AS (
    SELECT bill, 1 + 100 * (row_number() OVER (ORDER BY bill) - 1) // count(*) OVER () AS place
    FROM bills
    WHERE bill > 0
)
SELECT place::INT AS bucket, count(*) AS n_trips,
       min(bill)::DOUBLE AS min_amount, max(bill)::DOUBLE AS max_amount,
       sum(bill)::DOUBLE AS amount,
       sum(sum(bill)) OVER (ORDER BY place) / sum(sum(bill)) OVER () AS cumulative_share
FROM placed
GROUP BY place
