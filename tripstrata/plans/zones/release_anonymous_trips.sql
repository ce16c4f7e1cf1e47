WITH route_hours AS (
    SELECT 'route_hour' AS grain, date_trunc('hour', pickup_datetime) AS period_start, pulocationid, dolocationid,
           hvfhs_license_num AS vehicle, base_passenger_fare AS fare
    FROM trip_records
    WHERE pickup_datetime IS NOT NULL AND hvfhs_license_num IS NOT NULL AND pulocationid > 0 AND dolocationid > 0
), route_days AS (
    SELECT * REPLACE ('route_day' AS grain, date_trunc('day', period_start) AS period_start)
    FROM (FROM route_hours QUALIFY count(DISTINCT vehicle) OVER (PARTITION BY period_start, pulocationid, dolocationid) < 5)
), zone_days AS (
    SELECT * REPLACE ('zone_day' AS grain, NULL::INT AS dolocationid)
    FROM (FROM route_days QUALIFY count(DISTINCT vehicle) OVER (PARTITION BY period_start, pulocationid, dolocationid) < 5)
), days AS (
    SELECT * REPLACE ('day' AS grain, NULL::INT AS pulocationid)
    FROM (FROM zone_days QUALIFY count(DISTINCT vehicle) OVER (PARTITION BY period_start, pulocationid) < 5)
)
SELECT grain, period_start, pulocationid, dolocationid, count(*) AS trip_count, count(DISTINCT vehicle) AS vehicle_count,
       avg(fare) FILTER (isfinite(fare) AND fare > 0) AS mean_fare
FROM (FROM route_hours UNION ALL FROM route_days UNION ALL FROM zone_days UNION ALL FROM days)
GROUP BY ALL
HAVING vehicle_count >= 5
