-- Coordinates pass through text, as they do in the files.
SELECT row_number() OVER (ORDER BY event_time DESC, id DESC) AS row_rank,
       * REPLACE (nullif(vehicle_id, '') AS vehicle_id,
                  nullif(latitude::VARCHAR, 'nan')::DOUBLE AS latitude,
                  nullif(longitude::VARCHAR, 'nan')::DOUBLE AS longitude)
FROM ({{shown_points}})
