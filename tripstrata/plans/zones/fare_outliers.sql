WITH rates AS (
    SELECT row_no, pulocationid, base_passenger_fare / trip_miles AS fare_per_mile
    FROM trip_records
    WHERE pulocationid > 0 AND isfinite(trip_miles) AND trip_miles > 0 AND isfinite(base_passenger_fare)
), quartiles AS (
    SELECT pulocationid, list(fare_per_mile ORDER BY fare_per_mile) AS sorted,
           sorted[ceil(len(sorted) / 4)::INT] AS q1, sorted[ceil(3 * len(sorted) / 4)::INT] AS q3
    FROM rates
    GROUP BY pulocationid
)
SELECT row_no, pulocationid, fare_per_mile, q1, q3, if(fare_per_mile < q1, 'low', 'high') AS side
FROM rates
JOIN quartiles USING (pulocationid)
WHERE fare_per_mile NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
