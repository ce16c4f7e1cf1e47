SELECT id, vehicle_id, event_time, speed, count(*) OVER last_hour AS window_count, avg(speed) OVER last_hour AS rolling_speed
FROM ({{speed_readings}})
WINDOW last_hour AS (PARTITION BY vehicle_id ORDER BY epoch_us(event_time)
                     RANGE BETWEEN 3600000000 PRECEDING AND CURRENT ROW)
