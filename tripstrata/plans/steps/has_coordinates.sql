SELECT * EXCLUDE (district_name, geom) FROM gps_points WHERE latitude IS NOT NULL AND longitude IS NOT NULL
