WITH names AS (
    SELECT unnest(['row_no', 'hvfhs_license_num', 'pickup_datetime', 'pulocationid', 'dolocationid', 'trip_miles',
                   'trip_time', 'base_passenger_fare', 'latitude', 'longitude', 'speed', 'dispatch_note']) AS column_name,
           unnest(range(1, 13))::INT AS column_no
), cells AS (
    SELECT row_no, unnest(range(1, 13)) AS column_no,
           unnest([row_no::VARCHAR, hvfhs_license_num, pickup_datetime::VARCHAR, pulocationid::VARCHAR,
                   dolocationid::VARCHAR, doubles[1], trip_time::VARCHAR, doubles[2], doubles[3], doubles[4],
                   doubles[5], dispatch_note]) AS cell
    FROM (SELECT *, [CASE WHEN x = 0 THEN '0' ELSE nullif(x::VARCHAR, 'nan') END
                     FOR x IN [trip_miles, base_passenger_fare, latitude, longitude, speed]] AS doubles
          FROM trip_records)
)
SELECT column_name, column_no, count(row_no) AS row_count, count(row_no) - count(cell) AS missing_count,
       count(DISTINCT cell) AS distinct_count
FROM names
LEFT JOIN cells USING (column_no)
GROUP BY column_name, column_no
