SELECT row_number() OVER (ORDER BY vehicle_id) AS row_rank, vehicle_id
FROM (SELECT DISTINCT vehicle_id FROM ({{located_points}}) WHERE vehicle_id IS NOT NULL)
