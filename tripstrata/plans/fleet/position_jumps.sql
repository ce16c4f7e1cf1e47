WITH pairs AS (
    SELECT id, lag(id) OVER track AS previous_id, vehicle_id,
           (epoch_us(event_time) - epoch_us(lag(event_time) OVER track)) / 1e6 AS elapsed_seconds,
           lag(latitude) OVER track AS lat1, lag(longitude) OVER track AS lon1, latitude AS lat2, longitude AS lon2
    FROM ({{fixes}})
    WINDOW track AS (PARTITION BY vehicle_id ORDER BY event_time, id)
)
SELECT id, previous_id, vehicle_id, elapsed_seconds, distance_m
FROM (
{{measured}}
)
WHERE distance_m > 1000 + 55 * elapsed_seconds
