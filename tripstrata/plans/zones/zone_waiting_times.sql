WITH pauses AS (
    SELECT hvfhs_license_num AS vehicle_id, dolocationid AS location_id,
           (epoch_us(lead(pickup_datetime) OVER work) - epoch_us(pickup_datetime)) / 1e6 - trip_time AS wait,
           lead(pulocationid) OVER work IS NOT DISTINCT FROM dolocationid AS stayed
    FROM trip_records
    WHERE hvfhs_license_num IS NOT NULL AND pickup_datetime IS NOT NULL
    WINDOW work AS (PARTITION BY hvfhs_license_num ORDER BY pickup_datetime, row_no)
    QUALIFY trip_time BETWEEN 1 AND 86400 AND lead(pickup_datetime) OVER work > pickup_datetime
), single_cars AS (
    SELECT vehicle_id FROM pauses GROUP BY vehicle_id HAVING avg((wait < 0)::INT) <= 0.05
)
SELECT location_id, count(*) AS wait_count, avg(stayed::INT) AS stayed_share, median(wait) AS median_wait_seconds
FROM pauses JOIN single_cars USING (vehicle_id)
WHERE location_id > 0 AND wait BETWEEN 0 AND 7200
GROUP BY location_id
