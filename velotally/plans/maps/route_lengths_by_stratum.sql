-- uses: route_segments, point_zones, nearest_links
SELECT
    zone_name AS functional_area,
    coalesce(road_type, 'Unclassified') AS road_type,
    count(*) AS n_segments,
    sum(length) AS length
FROM (SELECT (x1 + x2) / 2 AS x, (y1 + y2) / 2 AS y, length FROM route_segments WHERE length > 0)
LEFT JOIN point_zones USING (x, y)
LEFT JOIN nearest_links USING (x, y)
GROUP BY ALL
