WITH pairs AS (
    SELECT *, latitude AS lat1, longitude AS lon1, 21e0 AS lat2, 106.6e0 AS lon2, 1000 AS radius_m
    FROM gps_points
    WHERE {{is_on_earth}} AND {{may_be_in_circle}}
)
SELECT row_number() OVER (ORDER BY event_time DESC NULLS FIRST, id DESC)::INT AS row_rank,
       vehicle_id, event_time, latitude, longitude, speed
FROM (
{{measured}}
)
WHERE distance_m <= radius_m
QUALIFY row_rank <= 200
