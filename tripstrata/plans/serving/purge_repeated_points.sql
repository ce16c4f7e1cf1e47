SELECT id, vehicle_id, event_time, latitude, longitude, speed, district_name,
       count(*) OVER copies - 1 AS removed_count
FROM gps_points
WINDOW copies AS (PARTITION BY vehicle_id, event_time, latitude, longitude, speed)
QUALIFY id = min(id) OVER copies
