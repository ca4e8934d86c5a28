-- uses: typed_links, link_segments, zone_edges, point_zones
-- A line has a covered point if one of its segments starts in the zone or meets one of its edges.
WITH crossings AS (
    SELECT
        link_id,
        zone_name,
        nullif((road.x2 - road.x1) * (edge.y2 - edge.y1) - (road.y2 - road.y1) * (edge.x2 - edge.x1), 0) AS turn,
        ((edge.x1 - road.x1) * (edge.y2 - edge.y1) - (edge.y1 - road.y1) * (edge.x2 - edge.x1)) / turn AS along_road,
        ((edge.x1 - road.x1) * (road.y2 - road.y1) - (edge.y1 - road.y1) * (road.x2 - road.x1)) / turn AS along_edge
    FROM link_segments AS road
    JOIN zone_edges AS edge
        ON least(road.x1, road.x2) <= greatest(edge.x1, edge.x2)
        AND greatest(road.x1, road.x2) >= least(edge.x1, edge.x2)
), touched AS (
    SELECT link_id, zone_name FROM crossings WHERE along_road BETWEEN 0 AND 1 AND along_edge BETWEEN 0 AND 1
    UNION ALL
    SELECT link_id, zone_name FROM link_segments JOIN point_zones ON x = x1 AND y = y1
)
SELECT functional_area, road_type, count(*) AS n_links, coalesce(sum(length_m), 0) AS length
FROM typed_links
LEFT JOIN (SELECT link_id, min(zone_name) AS functional_area FROM touched GROUP BY link_id) USING (link_id)
GROUP BY functional_area, road_type
