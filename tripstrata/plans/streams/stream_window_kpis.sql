SELECT window_start, count(*) FILTER (on_time) AS record_count,
       count(DISTINCT vehicle_id) FILTER (on_time) AS vehicle_count,
       avg(speed) FILTER (on_time AND isfinite(speed)) AS mean_speed,
       count(*) FILTER (NOT on_time) AS overdue_count
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
             ingestion_time <= window_start + INTERVAL 135 MINUTE AS on_time
      FROM ({{silver}}))
GROUP BY window_start
