-- Each point that lies in a district, with the lowest such district, by the even-odd rule.
WITH rings AS (
    SELECT *, [v.longitude FOR v IN boundary] AS xs, [v.latitude FOR v IN boundary] AS ys
    FROM districts
    WHERE len(boundary) >= 3
      AND list_bool_and([coalesce(isfinite(v.longitude) AND isfinite(v.latitude), false) FOR v IN boundary])
), boxes AS (
    SELECT district_id, list_min(xs) AS west, list_max(xs) AS east, list_min(ys) AS south, list_max(ys) AS north
    FROM rings
), edges AS (
    SELECT district_id, unnest(xs) AS x1, unnest(ys) AS y1,
           unnest(xs[2:] || xs[:1]) AS x2, unnest(ys[2:] || ys[:1]) AS y2
    FROM rings
), holders AS (
    SELECT id, district_id
    FROM gps_points
    JOIN boxes ON longitude BETWEEN west AND east AND latitude BETWEEN south AND north
    JOIN edges USING (district_id)
    WHERE (y1 > latitude) <> (y2 > latitude)
      AND longitude < x1 + (latitude - y1) * (x2 - x1) / (y2 - y1)
    GROUP BY id, district_id
    HAVING count(*) % 2 = 1
)
SELECT id, min(district_id) AS district_id FROM holders GROUP BY id
