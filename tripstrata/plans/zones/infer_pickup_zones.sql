WITH cells AS (
    SELECT row_no, pulocationid, per_degree, floor(latitude * per_degree) AS y, floor(longitude * per_degree) AS x
    FROM (SELECT *, unnest([256, 64, 16]) AS per_degree FROM trip_records WHERE {{is_on_earth}})
), votes AS (
    SELECT per_degree, y, x, pulocationid AS zone, count(*) AS votes,
           (sum(votes) OVER (PARTITION BY per_degree, y, x))::BIGINT AS support
    FROM cells
    WHERE pulocationid > 0
    GROUP BY per_degree, y, x, zone
)
SELECT row_no, zone AS pulocationid, support, votes / support AS agreement
FROM cells
LEFT JOIN votes USING (per_degree, y, x)
WHERE coalesce(cells.pulocationid, 0) <= 0
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY zone IS NULL, per_degree DESC, votes DESC, zone) = 1
