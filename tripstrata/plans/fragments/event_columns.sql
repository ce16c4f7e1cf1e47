vehicle_id, event_time, pickup_location_id, dropoff_location_id, trip_miles, trip_time,
    base_passenger_fare, latitude, longitude, speed
