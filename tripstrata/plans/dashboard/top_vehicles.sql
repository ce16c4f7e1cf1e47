SELECT row_number() OVER (ORDER BY count(*) DESC, vehicle_id)::INT AS row_rank, vehicle_id, count(*) AS record_count
FROM ({{shown_points}})
WHERE vehicle_id IS NOT NULL
GROUP BY vehicle_id
QUALIFY row_rank <= 10
