SELECT {{event_columns}}, ingestion_time, count(*) OVER event AS version_count
FROM ({{silver}})
WINDOW event AS (PARTITION BY vehicle_id, event_time, latitude, longitude)
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id, event_time, latitude, longitude
    ORDER BY ingestion_time DESC, speed DESC NULLS LAST, base_passenger_fare DESC NULLS LAST,
             trip_miles DESC NULLS LAST, trip_time DESC NULLS LAST,
             pickup_location_id DESC NULLS LAST, dropoff_location_id DESC NULLS LAST) = 1
