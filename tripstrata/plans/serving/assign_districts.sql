SELECT id, district_id, coalesce(nullif(districts.district_name, ''), 'Chưa gán') AS district_name
FROM gps_points
LEFT JOIN (
{{point_districts}}
) USING (id)
LEFT JOIN districts USING (district_id)
