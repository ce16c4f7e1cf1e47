WITH pairs AS (
    SELECT *
    FROM (SELECT id, vehicle_id, event_time, latitude AS lat1, longitude AS lon1 FROM gps_points WHERE {{is_on_earth}})
    JOIN ({{circles}}) ON {{may_be_in_circle}}
)
SELECT site_id,
       row_number() OVER (PARTITION BY site_id ORDER BY event_time DESC NULLS FIRST, id DESC)::INT AS row_rank,
       id, vehicle_id, event_time, count(*) OVER (PARTITION BY site_id) AS hit_count
FROM (
{{measured}}
)
WHERE distance_m <= radius_m
QUALIFY row_rank <= 200
