WITH positions AS (
    SELECT vehicle_id, id, latitude AS lat1, longitude AS lon1
    FROM ({{fixes}})
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time DESC, id DESC) = 1
), pairs AS (
    SELECT * FROM positions, (SELECT site_id, latitude AS lat2, longitude AS lon2 FROM search_sites WHERE {{is_on_earth}})
)
SELECT site_id, row_number() OVER (PARTITION BY site_id ORDER BY distance_m, vehicle_id)::INT AS row_rank,
       vehicle_id, id, distance_m
FROM (
{{measured}}
)
QUALIFY row_rank <= 5
