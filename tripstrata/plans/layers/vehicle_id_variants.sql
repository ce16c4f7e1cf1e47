SELECT vehicle_id, row_count, first(vehicle_id) OVER spellings AS usual_id,
       first(row_count) OVER spellings AS usual_row_count
FROM (SELECT vehicle_id, count(*) AS row_count FROM ({{silver}}) GROUP BY vehicle_id)
WINDOW spellings AS (PARTITION BY lower(nfc_normalize(trim(vehicle_id, ' '))) ORDER BY row_count DESC, vehicle_id)
QUALIFY vehicle_id <> usual_id
