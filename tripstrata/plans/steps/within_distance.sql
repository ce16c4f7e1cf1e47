WITH pairs AS (
    SELECT id, latitude AS lat1, longitude AS lon1, 21e0 AS lat2, 106.6e0 AS lon2 FROM gps_points WHERE {{is_on_earth}}
)
SELECT id, distance_m <= 1000 AS is_within
FROM gps_points
LEFT JOIN (
{{measured}}
) USING (id)
