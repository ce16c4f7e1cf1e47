SELECT {{with_defaults}} FROM ({{trip_events}})
