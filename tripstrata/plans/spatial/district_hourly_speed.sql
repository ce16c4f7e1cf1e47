SELECT district_id, hour(event_time)::INT AS event_hour, count(*) AS record_count,
       count(DISTINCT vehicle_id) AS vehicle_count, avg(speed) AS mean_speed, median(speed) AS median_speed
FROM ({{shown_points}})
LEFT JOIN (
{{point_districts}}
) USING (id)
WHERE isfinite(speed)
GROUP BY 1, 2
