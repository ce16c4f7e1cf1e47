SELECT * EXCLUDE (district_name, geom) FROM gps_points WHERE event_time::DATE BETWEEN '2025-02-10' AND '2025-02-16'
