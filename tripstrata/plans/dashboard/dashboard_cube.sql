SELECT ['vehicle_date', 'vehicle', 'date', 'all'][1 + grouping(vehicle_id, event_date)] AS grain,
       vehicle_id, event_date, count(*) AS record_count, count(DISTINCT counted_id) AS vehicle_count,
       avg(speed) AS mean_speed, max(event_time) AS latest_event_time
FROM (SELECT *, vehicle_id AS counted_id, event_time::DATE AS event_date FROM ({{shown_points}}))
GROUP BY CUBE (vehicle_id, event_date)
HAVING count(*) > 0
