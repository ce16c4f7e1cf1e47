WITH RECURSIVE cells AS (
    SELECT floor(latitude * 200)::INT AS cell_y, floor(longitude * 200)::INT AS cell_x, count(*) AS record_count
    FROM gps_points
    WHERE {{is_on_earth}}
    GROUP BY 1, 2
    QUALIFY record_count >= 3 AND record_count * 10000 >= sum(record_count) OVER ()
), reached AS (
    SELECT cell_y, cell_x, cell_y AS y, cell_x AS x FROM cells
    UNION
    SELECT reached.cell_y, reached.cell_x, cells.cell_y, cells.cell_x
    FROM (SELECT *, unnest([-1, 0, 1]) AS dx FROM (SELECT *, unnest([-1, 0, 1]) AS dy FROM reached)) AS reached
    JOIN cells ON cells.cell_y = y + dy AND cells.cell_x = x + dx
), labelled AS (
    SELECT cell_y, cell_x, min([y, x]) AS least_cell FROM reached GROUP BY 1, 2
)
SELECT cell_y, cell_x, record_count, least_cell[1] AS hotspot_y, least_cell[2] AS hotspot_x,
       count(*) OVER hotspot AS hotspot_cells, (sum(record_count) OVER hotspot)::BIGINT AS hotspot_records
FROM cells
JOIN labelled USING (cell_y, cell_x)
WINDOW hotspot AS (PARTITION BY least_cell)
