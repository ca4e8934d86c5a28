-- uses: map_points, link_segments, zone_edges
-- A ray to the east from a covered point crosses an odd number of the zone's edges.
SELECT x, y, min(zone_name) AS zone_name
FROM (
    SELECT x, y, zone_name
    FROM (SELECT x, y FROM map_points UNION SELECT x1, y1 FROM link_segments)
    JOIN zone_edges ON x BETWEEN zone_west AND greatest(x1, x2)
    WHERE (y1 > y) <> (y2 > y) AND x < x1 + (y - y1) / (y2 - y1) * (x2 - x1)
    GROUP BY x, y, object_id, zone_name
    HAVING count(*) % 2 = 1
)
GROUP BY x, y
