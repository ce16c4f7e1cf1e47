WITH objects AS MATERIALIZED (
    SELECT row_number() OVER () AS message, broker_time::DATE AS broker_date, object
    FROM ({{message_objects}})
    WHERE object IS NOT NULL
), expected AS (
    SELECT unnest(['vehicle_id', 'event_time', 'pickup_location_id', 'dropoff_location_id', 'trip_miles', 'trip_time',
                   'base_passenger_fare', 'latitude', 'longitude', 'speed']) AS field_name
), fields AS (
    SELECT message, broker_date, field_name, arg_max(json_type, place) AS json_type
    FROM (
        SELECT message, broker_date, item.key AS field_name, item.id::BIGINT AS place,
               CASE item.type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'decimal'
                    WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' ELSE lower(item.type) END AS json_type
        FROM objects, json_each(object) AS item
        UNION ALL
        SELECT message, broker_date, field_name, -1, 'absent' FROM objects, expected
    )
    GROUP BY ALL
)
SELECT broker_date, field_name, json_type, count(*) AS message_count, message_count / messages AS message_share,
       field_name IN (FROM expected) AS in_schema,
       broker_date = min(broker_date) OVER (PARTITION BY field_name, json_type) AS is_new
FROM fields JOIN (SELECT broker_date, count(*) AS messages FROM objects GROUP BY ALL) USING (broker_date)
GROUP BY broker_date, field_name, json_type, messages
