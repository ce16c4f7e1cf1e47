WITH pairs AS (
    SELECT *, latitude AS lat1, longitude AS lon1, 21e0 AS lat2, 106.6e0 AS lon2, 25000 AS radius_m
    FROM gps_points
    WHERE {{is_on_earth}} AND {{may_be_in_circle}}
)
SELECT id, vehicle_id, event_time, latitude, longitude, speed, distance_m
FROM (
{{measured}}
)
WHERE distance_m <= radius_m
