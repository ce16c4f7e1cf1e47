WITH kept AS (
    SELECT *, min(speed) OVER () AS low, max(speed) OVER () AS high
    FROM ({{shown_points}})
    WHERE speed BETWEEN 20 AND 60 AND event_time::DATE BETWEEN '2025-02-10' AND '2025-02-23'
)
SELECT 'kpi' AS panel, 'records' AS label, count(*)::DOUBLE AS amount FROM kept
UNION ALL SELECT 'kpi', 'vehicles', count(DISTINCT vehicle_id) FROM kept
UNION ALL SELECT 'kpi', 'mean_speed', coalesce(avg(speed), 0) FROM kept
UNION ALL SELECT 'hour', hour(event_time)::VARCHAR, count(*) FROM kept GROUP BY 2
UNION ALL (SELECT 'top_vehicle', vehicle_id, count(*) FROM kept WHERE vehicle_id IS NOT NULL
           GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 10)
UNION ALL SELECT 'speed_bin', if(low = high, 0, least(29, floor((speed - low) / (high - low) * 30)))::INT::VARCHAR,
                 count(*) FROM kept GROUP BY 2
