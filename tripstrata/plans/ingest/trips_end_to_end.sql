SELECT vehicle_id, avg(speed) AS avg_speed, count(*) AS trip_count, count(*) AS served_count,
       max(event_time) AS last_event_time
FROM (SELECT hvfhs_license_num AS vehicle_id, pickup_datetime AS event_time, latitude, longitude, speed
      FROM ({{trips_through_csv}}))
WHERE {{is_valid}}
GROUP BY vehicle_id
