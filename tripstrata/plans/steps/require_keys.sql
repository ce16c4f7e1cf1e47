SELECT * FROM bronze_events WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL
