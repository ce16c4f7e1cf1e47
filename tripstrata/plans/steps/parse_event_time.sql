SELECT topic_partition, topic_offset, time_text, event_time,
       event_time::DATE AS event_date, hour(event_time)::INT AS event_hour
FROM ({{message_events}})
