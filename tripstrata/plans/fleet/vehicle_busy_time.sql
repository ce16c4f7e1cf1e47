WITH pieces AS (
    SELECT vehicle_id, day, greatest(starts, day * 86400000000) AS starts, least(ends, (day + 1) * 86400000000) AS ends
    FROM (SELECT *, unnest(generate_series(starts // 86400000000, (ends - 1) // 86400000000)) AS day
          FROM ({{trip_spans}}))
), levels AS (
    SELECT *, sum(step) OVER sweep AS running, lead(instant) OVER sweep - instant AS lasts
    FROM (SELECT vehicle_id, day, unnest([starts, ends]) AS instant, unnest([1, -1]) AS step FROM pieces)
    WINDOW sweep AS (PARTITION BY vehicle_id, day ORDER BY instant, step)
)
SELECT vehicle_id, DATE '1970-01-01' + day::INT AS busy_date,
       sum(lasts) FILTER (running > 0) / 1e6 AS busy_seconds, max(running)::BIGINT AS peak_trips
FROM levels
GROUP BY vehicle_id, day
