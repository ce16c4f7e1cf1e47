WITH pairs AS (
    SELECT id, latitude AS lat1, longitude AS lon1, 21e0 AS lat2, 106.6e0 AS lon2, 1000 AS radius_m
    FROM gps_points
    WHERE {{is_on_earth}} AND {{may_be_in_circle}}
), hits AS (
    SELECT id FROM (
{{measured}}
    )
    WHERE distance_m <= radius_m
)
SELECT 'preview' AS section, row_number() OVER (ORDER BY id) AS row_rank, *, count(*) OVER () AS total_rows
FROM gps_points
QUALIFY row_rank <= 5
UNION ALL
SELECT 'hit', row_number() OVER (ORDER BY event_time DESC NULLS FIRST, id DESC), *, count(*) OVER ()
FROM gps_points SEMI JOIN hits USING (id)
