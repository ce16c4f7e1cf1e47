* REPLACE (
    coalesce(pickup_location_id, -1) AS pickup_location_id,
    coalesce(dropoff_location_id, -1) AS dropoff_location_id,
    coalesce(if(isnan(trip_miles), NULL, trip_miles), 0) AS trip_miles,
    coalesce(if(isnan(trip_time), NULL, trip_time), 0) AS trip_time,
    coalesce(if(isnan(base_passenger_fare), NULL, base_passenger_fare), 0) AS base_passenger_fare
)
