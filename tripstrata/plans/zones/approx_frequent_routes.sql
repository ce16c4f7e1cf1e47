SELECT pickup_location_id, dropoff_location_id, count(*) AS estimated_trips,
       (sum(estimated_trips) OVER ())::BIGINT AS total_trips
FROM ({{silver}})
WHERE pickup_location_id > 0 AND dropoff_location_id > 0
GROUP BY 1, 2
QUALIFY estimated_trips * 1000 >= total_trips
