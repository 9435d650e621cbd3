WITH fares AS (
    SELECT *, TRY_CAST(fare_amount AS DECIMAL(18, 2)) AS fare FROM yellow_trips WHERE fare > 0
),
quartiles AS (
    SELECT pulocationid, dolocationid,
           list(fare ORDER BY fare)[(count(*) + 3) // 4] AS low,
           list(fare ORDER BY fare)[(3 * count(*) + 3) // 4] AS high
    FROM fares
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
       fare_amount, low::DOUBLE AS q1, high::DOUBLE AS q3, if(fare > high, 'high', 'low') AS side
FROM fares JOIN quartiles USING (pulocationid, dolocationid)
WHERE fare > high + 3 * (high - low) OR fare < low - 3 * (high - low)
