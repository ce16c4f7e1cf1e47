SELECT vehicle_id, avg(speed) AS avg_speed, count(*) AS trip_count,
       CASE WHEN min(ingestion_time) >= TIMESTAMPTZ '2025-03-24 00:00:00+00' THEN 'inserted'
            WHEN max(ingestion_time) >= TIMESTAMPTZ '2025-03-24 00:00:00+00' THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM ({{silver}})
GROUP BY vehicle_id
