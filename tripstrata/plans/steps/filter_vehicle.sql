SELECT * EXCLUDE (district_name, geom) FROM gps_points WHERE vehicle_id = 'FLEET01'
