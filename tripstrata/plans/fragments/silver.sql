SELECT * FROM bronze_events WHERE {{is_valid}}
