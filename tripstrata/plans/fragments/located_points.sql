SELECT id, vehicle_id, event_time, latitude, longitude, if(isnan(speed), NULL, speed) AS speed,
       coalesce(nullif(district_name, ''), 'Chưa gán') AS district_name
FROM gps_points
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
