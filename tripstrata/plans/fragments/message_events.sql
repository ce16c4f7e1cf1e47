WITH fields AS (
    SELECT *,
           [if(json_type(object, key) IN ('BIGINT', 'UBIGINT'), try_cast(object ->> key AS INT), NULL)
            FOR key IN ['pickup_location_id', 'dropoff_location_id']] AS zones,
           [if(json_type(object, key) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(object ->> key AS DOUBLE), NULL)
            FOR key IN ['trip_miles', 'trip_time', 'base_passenger_fare', 'latitude', 'longitude', 'speed']] AS numbers,
           object ->> 'event_time' AS time_text
    FROM ({{message_objects}})
)
SELECT topic_partition, topic_offset, broker_time, time_text,
       if(json_type(object, 'vehicle_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'),
          object ->> 'vehicle_id', NULL) AS vehicle_id,
       if(regexp_full_match(time_text, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?'),
          try_cast(time_text AS TIMESTAMPTZ), NULL) AS event_time,
       zones[1] AS pickup_location_id, zones[2] AS dropoff_location_id,
       numbers[1] AS trip_miles, numbers[2] AS trip_time, numbers[3] AS base_passenger_fare,
       numbers[4] AS latitude, numbers[5] AS longitude, numbers[6] AS speed
FROM fields
