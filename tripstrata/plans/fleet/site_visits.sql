WITH tracks AS (
    SELECT id, vehicle_id, event_time, latitude AS lat1, longitude AS lon1,
           row_number() OVER track AS place, lead(event_time) OVER track AS next_time
    FROM ({{fixes}})
    WINDOW track AS (PARTITION BY vehicle_id ORDER BY event_time, id)
), pairs AS (
    SELECT * FROM tracks JOIN ({{circles}}) ON {{may_be_in_circle}}
), inside AS (
    SELECT *, place - row_number() OVER (PARTITION BY site_id, vehicle_id ORDER BY place) AS visit
    FROM (
{{measured}}
    )
    WHERE distance_m <= radius_m
)
SELECT site_id, first(id ORDER BY place) AS first_id, vehicle_id, min(event_time) AS entered_at,
       max(event_time) AS last_seen_at, last(next_time ORDER BY place) AS left_at, count(*) AS point_count
FROM inside
GROUP BY site_id, vehicle_id, visit
