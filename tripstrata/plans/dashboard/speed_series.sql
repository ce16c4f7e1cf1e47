SELECT row_number() OVER (ORDER BY event_time, id) AS row_rank, event_time, speed
FROM ({{shown_points}})
WHERE vehicle_id = 'FLEET01'
