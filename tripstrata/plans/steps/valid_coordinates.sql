SELECT * FROM bronze_events WHERE {{is_on_earth}}
