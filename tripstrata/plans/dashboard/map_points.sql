SELECT row_number() OVER (ORDER BY event_time DESC, id DESC)::INT AS row_rank,
       vehicle_id, event_time, latitude, longitude, speed,
       printf('%.5f', latitude) AS latitude_text, printf('%.5f', longitude) AS longitude_text,
       printf('%.2f', speed) AS speed_text
FROM ({{shown_points}})
WHERE isfinite(latitude) AND isfinite(longitude) AND isfinite(speed)
QUALIFY row_rank <= 2000
