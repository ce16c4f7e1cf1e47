SELECT * FROM ({{located_points}}) WHERE event_time IS NOT NULL AND speed IS NOT NULL
