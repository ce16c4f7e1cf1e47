SELECT filter_id, count(id) AS record_count, count(DISTINCT p.vehicle_id) AS vehicle_count,
       coalesce(avg(speed), 0) AS mean_speed, max(event_time) AS latest_event_time
FROM dashboard_filters AS f
LEFT JOIN ({{shown_points}}) AS p
  ON (f.vehicle_id IS NULL OR f.vehicle_id = p.vehicle_id)
 AND (speed_min IS NULL OR isnan(speed_min) OR speed >= speed_min)
 AND (speed_max IS NULL OR isnan(speed_max) OR speed <= speed_max)
 AND (date_from IS NULL OR date_to IS NULL OR event_time::DATE BETWEEN date_from AND date_to)
GROUP BY filter_id
