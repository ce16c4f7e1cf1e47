SELECT if(broker_time < TIMESTAMPTZ '2025-04-04 00:00:00+00', 1, 2) AS run_no, {{event_columns}}
FROM ({{message_events}})
