SELECT event_time::DATE AS event_date,
       count(*) FILTER (ingestion_time < TIMESTAMPTZ '2025-03-24 00:00:00+00') AS rows_before,
       count(*) AS rows_after, rows_after > rows_before AS rewritten
FROM ({{silver}})
GROUP BY 1
