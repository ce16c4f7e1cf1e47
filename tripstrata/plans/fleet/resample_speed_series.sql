WITH slots AS (
    SELECT vehicle_id, time_bucket(INTERVAL 15 MINUTE, event_time) AS slot_start, count(*) AS points, avg(speed) AS speed
    FROM ({{speed_readings}})
    GROUP BY 1, 2
), grid AS (
    SELECT vehicle_id, unnest(generate_series(min(slot_start), max(slot_start), INTERVAL 15 MINUTE)) AS slot_start
    FROM slots
    GROUP BY vehicle_id, slots.slot_start::DATE
)
SELECT vehicle_id, slot_start, coalesce(points, 0) AS record_count,
       last_value(speed IGNORE NULLS) OVER (PARTITION BY vehicle_id ORDER BY slot_start) AS mean_speed
FROM grid
LEFT JOIN slots USING (vehicle_id, slot_start)
