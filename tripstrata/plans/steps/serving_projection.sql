SELECT vehicle_id, event_time, latitude, longitude, speed FROM ({{silver}})
