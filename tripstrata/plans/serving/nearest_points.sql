WITH pairs AS (
    SELECT *, latitude AS lat1, longitude AS lon1, 21e0 AS lat2, 106.6e0 AS lon2
    FROM gps_points
    WHERE {{is_on_earth}} AND NOT isnan(latitude + longitude)
)
SELECT id, vehicle_id, event_time, latitude, longitude, speed, distance_m,
       (row_number() OVER (ORDER BY distance_m, id))::INT AS row_rank
FROM (
{{measured}}
)
QUALIFY row_rank <= 200
