WITH marked AS (
    SELECT *, coalesce(lag(speed) OVER track > 50
                       AND epoch_us(event_time) - epoch_us(lag(event_time) OVER track) <= 3600000000, false) AS continues
    FROM ({{speed_readings}})
    WINDOW track AS (PARTITION BY vehicle_id ORDER BY event_time, id)
), numbered AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY vehicle_id ORDER BY event_time, id) AS episode
    FROM marked
    WHERE speed > 50
)
SELECT first(id ORDER BY event_time, id) AS first_id, vehicle_id, min(event_time) AS started_at,
       max(event_time) AS ended_at, count(*) AS point_count, max(speed) AS max_speed
FROM numbered
GROUP BY vehicle_id, episode
HAVING started_at < ended_at
