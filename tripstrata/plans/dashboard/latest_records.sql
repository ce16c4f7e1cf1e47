SELECT row_number() OVER (ORDER BY event_time DESC, id DESC)::INT AS row_rank,
       vehicle_id, event_time, latitude, longitude, speed
FROM ({{shown_points}})
QUALIFY row_rank <= 100
