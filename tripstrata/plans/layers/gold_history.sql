SELECT vehicle_id, ingestion_time::DATE AS valid_from, lead(valid_from) OVER by_day AS valid_to,
       sum(sum(speed)) OVER by_day / sum(count(speed)) OVER by_day AS avg_speed,
       (sum(count(*)) OVER by_day)::BIGINT AS trip_count
FROM ({{silver}})
GROUP BY vehicle_id, valid_from
WINDOW by_day AS (PARTITION BY vehicle_id ORDER BY valid_from)
