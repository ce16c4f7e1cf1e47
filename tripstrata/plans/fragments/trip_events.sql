SELECT hvfhs_license_num AS vehicle_id, pickup_datetime AS event_time,
       pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
       trip_miles, trip_time::DOUBLE AS trip_time, base_passenger_fare, latitude, longitude, speed
FROM trip_records
