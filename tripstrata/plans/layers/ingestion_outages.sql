SELECT lag(ingestion_time) OVER (ORDER BY ingestion_time) AS stopped_at, ingestion_time AS resumed_at,
       (epoch_us(resumed_at) - epoch_us(stopped_at)) / 1e6 AS silent_seconds, count(*) AS backlog_rows
FROM bronze_events
GROUP BY ingestion_time
QUALIFY silent_seconds > 1800
