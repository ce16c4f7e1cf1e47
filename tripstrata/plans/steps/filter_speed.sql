SELECT * EXCLUDE (district_name, geom) FROM gps_points WHERE speed BETWEEN 30 AND 50 AND NOT isnan(speed)
