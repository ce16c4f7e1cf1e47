SELECT hour(event_time)::INT AS event_hour, count(*) AS record_count FROM ({{shown_points}}) GROUP BY 1
