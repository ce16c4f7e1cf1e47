SELECT vehicle_id, avg(speed) AS avg_speed, count(*) AS trip_count FROM ({{silver}}) GROUP BY vehicle_id
