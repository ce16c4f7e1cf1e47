WITH fixes AS (SELECT *, epoch_us(event_time) AS micros FROM ({{fixes}})),
pairs AS (
    SELECT a.id, b.vehicle_id AS other, a.latitude AS lat1, a.longitude AS lon1,
           b.latitude AS lat2, b.longitude AS lon2, 500 AS radius_m
    FROM fixes AS a
    JOIN fixes AS b ON b.micros BETWEEN a.micros - 300000000 AND a.micros + 300000000
    WHERE a.vehicle_id <> b.vehicle_id AND {{may_be_in_circle}}
)
SELECT id, count(other) AS near_points, count(DISTINCT other) AS near_vehicles
FROM fixes
LEFT JOIN (SELECT id, other FROM (
{{measured}}
) WHERE distance_m <= radius_m) USING (id)
GROUP BY id
