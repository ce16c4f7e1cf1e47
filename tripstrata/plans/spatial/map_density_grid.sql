SELECT zoom,
       least(2 ^ zoom - 1, floor((longitude + 180) / 360 * 2 ^ zoom))::INT AS tile_x,
       floor((1 - asinh(tan(radians(latitude))) / pi()) / 2 * 2 ^ zoom)::INT AS tile_y,
       count(*) AS record_count, avg(speed) FILTER (isfinite(speed)) AS mean_speed
FROM (SELECT *, unnest([9, 10, 12, 14]) AS zoom FROM gps_points)
WHERE latitude BETWEEN -85 AND 85 AND longitude BETWEEN -180 AND 180
GROUP BY 1, 2, 3
