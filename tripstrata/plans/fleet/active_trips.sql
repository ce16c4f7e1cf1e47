SELECT to_timestamp(mark * 300) AS mark_time, count(*) AS trip_count, count(DISTINCT vehicle_id) AS vehicle_count
FROM (SELECT *, unnest(generate_series(starts // 300000000, ends // 300000000)) AS mark FROM ({{trip_spans}}))
WHERE mark * 300000000 >= starts AND mark * 300000000 < ends
GROUP BY mark
