SELECT *, if(json_valid(text) AND regexp_matches(text, '^\s*\{'), text, NULL) AS object
FROM (SELECT *, try(decode(payload)) AS text FROM gps_raw)
