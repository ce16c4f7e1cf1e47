-- The rows of `pairs` with the distance from (lat1, lon1) to (lat2, lon2), by Vincenty's iteration.
WITH RECURSIVE steps AS (
    SELECT pairs AS pair, 0 AS step, radians(lon2 - lon1) AS span, 0::DOUBLE AS distance_m FROM pairs
    UNION ALL
    SELECT pair, step + 1,
           radians(pair.lon2 - pair.lon1) + (1 - c) * f * sin_alpha
               * (sigma + c * sin_sigma * (middle + c * cos_sigma * (2 * middle ^ 2 - 1))),
           6378137 * (1 - f) * a * (sigma - b * sin_sigma * (middle + b / 4
               * (cos_sigma * (2 * middle ^ 2 - 1)
                  - b / 6 * middle * (4 * sin_sigma ^ 2 - 3) * (4 * middle ^ 2 - 3))))
    FROM (
        SELECT *,
               f / 16 * tilt * (4 + f * (4 - 3 * tilt)) AS c,
               tilt * (1 / (1 - f) ^ 2 - 1) AS u,
               1 + u / 16384 * (4096 + u * (-768 + u * (320 - 175 * u))) AS a,
               u / 1024 * (256 + u * (-128 + u * (74 - 47 * u))) AS b,
               if(tilt = 0, 0, cos_sigma - 2 * sin(u1) * sin(u2) / tilt) AS middle
        FROM (
            SELECT *,
                   1 / 298.257223563e0 AS f,
                   atan((1 - f) * tan(radians(pair.lat1))) AS u1,
                   atan((1 - f) * tan(radians(pair.lat2))) AS u2,
                   sqrt((cos(u2) * sin(span)) ^ 2
                        + (cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(span)) ^ 2) AS sin_sigma,
                   sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(span) AS cos_sigma,
                   atan2(sin_sigma, cos_sigma) AS sigma,
                   if(sin_sigma = 0, 0, cos(u1) * cos(u2) * sin(span) / sin_sigma) AS sin_alpha,
                   1 - sin_alpha ^ 2 AS tilt
            FROM steps
            WHERE step < 10
        )
    )
)
SELECT unnest(pair), distance_m FROM steps WHERE step = 10
