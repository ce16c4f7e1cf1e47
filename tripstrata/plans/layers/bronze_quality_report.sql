SELECT ingestion_time::DATE AS ingestion_date, count(*) AS row_count,
       count(DISTINCT ingestion_time) AS batch_count,
       count(*) FILTER ({{is_valid}}) AS valid_count,
       count(*) FILTER (speed IS NULL OR isnan(speed)) AS no_speed_count,
       count(*) FILTER (lag > 3600) AS late_count,
       count(*) FILTER (lag < 0) AS future_count,
       median(lag) AS median_lag_seconds
FROM (SELECT *, (epoch_us(ingestion_time) - epoch_us(event_time)) / 1e6 AS lag FROM bronze_events)
GROUP BY 1
