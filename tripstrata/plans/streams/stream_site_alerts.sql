WITH pairs AS (
    SELECT *
    FROM (SELECT *, latitude AS lat1, longitude AS lon1 FROM ({{silver}}) WHERE isfinite(speed) AND speed > 50)
    JOIN ({{circles}}) ON {{may_be_in_circle}}
)
SELECT site_id, vehicle_id, event_time, latitude, longitude, speed
FROM (
{{measured}}
)
WHERE distance_m <= radius_m
