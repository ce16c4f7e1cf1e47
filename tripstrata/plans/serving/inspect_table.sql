SELECT *, count(*) OVER () AS total_rows FROM gps_points ORDER BY id LIMIT 5
