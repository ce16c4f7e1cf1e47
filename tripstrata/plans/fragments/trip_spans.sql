SELECT vehicle_id, epoch_us(event_time) AS starts, starts + floor(trip_time)::BIGINT * 1000000 AS ends
FROM ({{silver}})
WHERE trip_time BETWEEN 1 AND 86400
