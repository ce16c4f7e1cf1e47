WITH marked AS (
    SELECT *, epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY vehicle_id ORDER BY event_time))
              > 7200000000 AS is_new
    FROM ({{silver}})
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY vehicle_id ORDER BY event_time) AS shift FROM marked
)
SELECT vehicle_id, min(event_time) AS shift_start, max(event_time) AS shift_end, count(*) AS trip_count,
       coalesce(sum(trip_miles) FILTER (isfinite(trip_miles)), 0) AS total_miles
FROM numbered
GROUP BY vehicle_id, shift
