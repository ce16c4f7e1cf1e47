SELECT * FROM ({{shown_points}}) WHERE vehicle_id IS NOT NULL AND isfinite(speed)
