-- uses: typed_links, snap_sites_to_roads
-- First the least distance to each node, then the sites that reach it along shortest paths.
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT unnest([start_node, end_node]) AS node_id, unnest([end_node, start_node]) AS neighbour, length_m
    FROM typed_links
), starts AS MATERIALIZED (
    SELECT unnest([start_node, end_node]) AS node_id, site_id FROM snap_sites_to_roads JOIN typed_links USING (link_id)
), distances (node_id, distance_m) USING KEY (node_id) AS (
    SELECT DISTINCT node_id, 0::DOUBLE FROM starts
    UNION ALL
    SELECT neighbour, min(news.distance_m + length_m)
    FROM distances AS news
    JOIN steps ON steps.node_id = news.node_id AND length_m >= 0
    LEFT JOIN recurring.distances AS known ON known.node_id = neighbour
    WHERE known.distance_m IS NULL OR news.distance_m + length_m < known.distance_m
    GROUP BY neighbour
), shortest_steps AS MATERIALIZED (
    SELECT steps.node_id, neighbour
    FROM steps
    JOIN distances AS here ON here.node_id = steps.node_id
    JOIN distances AS there ON there.node_id = neighbour
    WHERE length_m >= 0 AND here.distance_m + length_m <= there.distance_m + 1e-6
), nearest AS (
    SELECT node_id, site_id FROM starts
    UNION
    SELECT neighbour, site_id FROM nearest JOIN shortest_steps USING (node_id)
)
SELECT node_id, min(site_id) AS site_id, min(distance_m) AS distance_m
FROM steps
LEFT JOIN nearest USING (node_id)
LEFT JOIN distances USING (node_id)
GROUP BY node_id
