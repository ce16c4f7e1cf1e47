SELECT coalesce(min(speed), 0) AS speed_min, coalesce(max(speed), 100) AS speed_max,
       min(event_time)::DATE AS date_min, max(event_time)::DATE AS date_max
FROM ({{located_points}})
