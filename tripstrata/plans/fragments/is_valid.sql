vehicle_id IS NOT NULL AND event_time IS NOT NULL AND {{is_on_earth}}
