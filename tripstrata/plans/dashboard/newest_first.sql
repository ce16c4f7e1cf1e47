SELECT row_number() OVER (ORDER BY event_time DESC NULLS FIRST, id DESC) AS row_rank, id, vehicle_id, event_time
FROM ({{located_points}})
