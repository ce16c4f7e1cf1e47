SELECT id, filled AS geom, filled IS DISTINCT FROM stored AS changed
FROM (SELECT id, geom AS stored, if({{is_on_earth}}, {'x': longitude, 'y': latitude, 'srid': 4326}, NULL) AS filled
      FROM gps_points)
