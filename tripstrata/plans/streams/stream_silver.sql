SELECT {{event_columns}}, event_time::DATE AS event_date FROM ({{message_events}}) WHERE {{is_valid}}
