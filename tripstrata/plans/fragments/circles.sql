SELECT site_id, latitude AS lat2, longitude AS lon2, radius_m
FROM search_sites
WHERE {{is_on_earth}} AND isfinite(radius_m) AND radius_m >= 0
