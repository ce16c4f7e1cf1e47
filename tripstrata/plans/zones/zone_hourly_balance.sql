WITH ends AS (
    SELECT pickup_location_id AS location_id, event_time AS moment, true AS is_pickup FROM ({{silver}})
    UNION ALL
    SELECT dropoff_location_id, event_time + to_seconds(floor(trip_time)), false
    FROM ({{silver}})
    WHERE trip_time BETWEEN 1 AND 86400
)
SELECT location_id, date_trunc('hour', moment) AS hour_start,
       count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs,
       dropoffs - pickups AS net_inflow,
       (sum(net_inflow) OVER (PARTITION BY location_id ORDER BY hour_start))::BIGINT AS running_inflow
FROM ends
WHERE location_id > 0
GROUP BY 1, 2
