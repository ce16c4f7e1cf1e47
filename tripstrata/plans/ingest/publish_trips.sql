SELECT {{with_defaults}} FROM ({{csv_events}})
