WITH pairs AS (
    SELECT vehicle_id, event_time::DATE AS event_date,
           lag(latitude) OVER day AS lat1, lag(longitude) OVER day AS lon1, latitude AS lat2, longitude AS lon2
    FROM ({{fixes}})
    WINDOW day AS (PARTITION BY vehicle_id, event_time::DATE ORDER BY event_time, id)
)
SELECT vehicle_id, event_date, count(*) AS point_count,
       coalesce(sum(leg) FILTER (leg <= 200000), 0) AS distance_m, count(*) FILTER (leg > 200000) AS skipped_legs
FROM (SELECT vehicle_id, event_date, distance_m AS leg FROM (
{{measured}}
))
GROUP BY vehicle_id, event_date
