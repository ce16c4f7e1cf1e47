WITH stored AS (
    SELECT 'bronze' AS layer, vehicle_id, event_time FROM bronze_events
    UNION ALL SELECT 'silver', vehicle_id, event_time FROM ({{silver}})
    UNION ALL SELECT DISTINCT 'gold', vehicle_id, NULL FROM ({{silver}})
    UNION ALL SELECT 'serving', vehicle_id, event_time FROM gps_points
), spelt AS (
    SELECT *, nfc_normalize(lower(regexp_replace(vehicle_id, '[\t-\r\x{85}\pZ]', '', 'g'))) AS plain FROM stored
)
SELECT layer, event_time::DATE AS event_date, count(*) AS rows_before,
       count(*) FILTER (plain IS NULL OR plain NOT IN ('v0000003', 'v0000017', 'fleet02', 'xe-đơ-07')) AS rows_after,
       rows_before - rows_after AS rows_erased
FROM spelt
GROUP BY layer, event_date
