-- uses: route_points
SELECT
    route_id, line_no, point_no,
    x AS x1, y AS y1, lead(x) OVER along AS x2, lead(y) OVER along AS y2,
    sqrt((x2 - x1) ** 2 + (y2 - y1) ** 2) AS length
FROM route_points
WHERE route_id NOT IN (SELECT route_id FROM route_points WHERE x IS NULL OR y IS NULL)
WINDOW along AS (PARTITION BY route_id, line_no ORDER BY point_no)
QUALIFY x2 IS NOT NULL
