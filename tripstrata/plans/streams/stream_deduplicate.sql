SELECT DISTINCT {{event_columns}} FROM ({{silver}})
