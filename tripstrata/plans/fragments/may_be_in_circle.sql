abs(lat1 - lat2) * 110000 <= radius_m
    AND (abs(lat2) > 60 OR radius_m > 100000 OR (180 - abs(180 - abs(lon1 - lon2))) * 50000 <= radius_m)
