SELECT count(*) AS record_count, count(DISTINCT vehicle_id) AS vehicle_count,
       coalesce(avg(speed), 0) AS mean_speed, max(event_time) AS latest_event_time,
       coalesce(replace(strftime(latest_event_time, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''), 'N/A') AS latest_text
FROM ({{shown_points}})
