{{csv_events}}
