SELECT *, concat_ws(',',
           if(vehicle_id IS NULL, 'vehicle_id', NULL),
           if(event_time IS NULL, 'event_time', NULL),
           if(latitude BETWEEN -90 AND 90, NULL, 'latitude'),
           if(longitude BETWEEN -180 AND 180, NULL, 'longitude')) AS failed_rules
FROM bronze_events
WHERE failed_rules <> ''
