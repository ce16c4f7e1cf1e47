SELECT vehicle_id, event_time, latitude, longitude, speed
FROM ({{silver}})
WHERE event_time <= ingestion_time
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id
    ORDER BY event_time DESC, ingestion_time DESC, latitude DESC, longitude DESC, speed DESC NULLS LAST) = 1
