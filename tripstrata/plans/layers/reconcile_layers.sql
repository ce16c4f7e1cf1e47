WITH silver AS (SELECT vehicle_id, event_time, latitude, longitude, speed FROM ({{silver}})),
served AS (SELECT vehicle_id, event_time, latitude, longitude, speed FROM gps_points),
tagged AS (
    SELECT event_time, 'silver' AS tag FROM silver
    UNION ALL SELECT event_time, 'served' FROM served
    UNION ALL SELECT event_time, 'missing' FROM (FROM silver EXCEPT ALL FROM served)
    UNION ALL SELECT event_time, 'surplus' FROM (FROM served EXCEPT ALL FROM silver)
)
SELECT event_time::DATE AS event_date,
       count(*) FILTER (tag = 'silver') AS silver_rows, count(*) FILTER (tag = 'served') AS served_rows,
       count(*) FILTER (tag = 'missing') AS missing_rows, count(*) FILTER (tag = 'surplus') AS surplus_rows
FROM tagged
GROUP BY 1
