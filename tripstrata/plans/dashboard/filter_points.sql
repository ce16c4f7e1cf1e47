SELECT * FROM ({{shown_points}})
WHERE vehicle_id = 'FLEET01' AND speed BETWEEN 30 AND 50
  AND event_time::DATE BETWEEN '2025-02-10' AND '2025-02-16'
