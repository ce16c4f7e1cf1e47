SELECT id, vehicle_id, event_time, latitude, longitude, speed,
       CASE WHEN {{is_on_earth}} AND NOT isnan(latitude + longitude)
            THEN id > (SELECT min(id) // 2 + max(id) // 2 FROM gps_points)
       END AS is_added
FROM gps_points
