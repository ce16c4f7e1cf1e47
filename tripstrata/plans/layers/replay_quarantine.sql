WITH centres AS (
    SELECT pickup_location_id, list(latitude ORDER BY latitude)[(count(*) + 1) // 2] AS centre_latitude,
           list(longitude ORDER BY longitude)[(count(*) + 1) // 2] AS centre_longitude
    FROM ({{silver}})
    WHERE pickup_location_id > 0
    GROUP BY ALL
), misplaced AS (
    SELECT *, CASE WHEN abs(longitude) <= 90 AND abs(latitude) <= 180 AND isfinite(latitude + longitude) THEN 'swapped'
                   WHEN centre_latitude IS NOT NULL THEN 'zone_centre' END AS repair
    FROM (FROM bronze_events EXCEPT ALL {{silver}}) LEFT JOIN centres USING (pickup_location_id)
    WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT * EXCLUDE (centre_latitude, centre_longitude)
         REPLACE (if(repair = 'swapped', longitude, centre_latitude) AS latitude,
                  if(repair = 'swapped', latitude, centre_longitude) AS longitude)
FROM misplaced
WHERE repair IS NOT NULL
