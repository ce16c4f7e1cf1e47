SELECT vehicle_id, time_text AS event_time, pickup_location_id, dropoff_location_id, trip_miles, trip_time,
       base_passenger_fare, latitude, longitude, speed, topic_partition, topic_offset
FROM ({{message_events}})
