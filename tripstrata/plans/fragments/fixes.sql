SELECT id, vehicle_id, event_time, latitude, longitude FROM gps_points WHERE {{is_valid}}
