SELECT vehicle_id, event_time::DATE AS event_date, count(*) AS trip_count,
       avg(speed) FILTER (isfinite(speed)) AS avg_speed,
       max(speed) FILTER (isfinite(speed)) AS max_speed,
       coalesce(sum(trip_miles) FILTER (isfinite(trip_miles)), 0) AS total_miles,
       coalesce(sum(base_passenger_fare) FILTER (isfinite(base_passenger_fare)), 0) AS total_fare
FROM ({{silver}})
GROUP BY 1, 2
