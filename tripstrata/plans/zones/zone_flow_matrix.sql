SELECT pickup_location_id, dropoff_location_id, count(*) AS trip_count,
       trip_count / sum(trip_count) OVER (PARTITION BY pickup_location_id) AS origin_share,
       row_number() OVER (PARTITION BY pickup_location_id ORDER BY trip_count DESC, dropoff_location_id)::INT AS origin_rank,
       median(trip_time) FILTER (isfinite(trip_time) AND trip_time > 0) AS median_trip_time,
       avg(base_passenger_fare) FILTER (isfinite(base_passenger_fare) AND base_passenger_fare > 0) AS mean_fare
FROM ({{silver}})
WHERE pickup_location_id > 0 AND dropoff_location_id > 0
GROUP BY 1, 2
