{{trip_events}}
