WITH records AS (
    SELECT [nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
            FOR cell IN regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells,
           [nullif(try_cast(cell AS DOUBLE), 'NaN'::DOUBLE) FOR cell IN cells] AS numbers
    FROM trip_csv
    WHERE regexp_matches(csv_line, '\S') AND NOT starts_with(csv_line, 'hvfhs_license_num,')
)
SELECT cells[1] AS vehicle_id, cells[2] AS event_time,
       try_cast(trunc(numbers[3]) AS INT) AS pickup_location_id,
       try_cast(trunc(numbers[4]) AS INT) AS dropoff_location_id,
       numbers[5] AS trip_miles, numbers[6] AS trip_time, numbers[7] AS base_passenger_fare,
       numbers[8] AS latitude, numbers[9] AS longitude, numbers[10] AS speed
FROM records
