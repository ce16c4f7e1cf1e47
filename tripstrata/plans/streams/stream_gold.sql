SELECT vehicle_id, avg(speed) AS avg_speed, count(*) AS trip_count, max(event_time) AS last_event_time
FROM ({{silver}})
GROUP BY vehicle_id
