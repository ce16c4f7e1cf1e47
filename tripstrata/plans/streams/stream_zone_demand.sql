SELECT pickup_location_id, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(earlier) AS window_start,
       count(*) AS trip_count,
       coalesce(sum(base_passenger_fare) FILTER (isfinite(base_passenger_fare) AND base_passenger_fare > 0), 0) AS total_fare
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM ({{silver}}))
WHERE pickup_location_id > 0
GROUP BY 1, 2
