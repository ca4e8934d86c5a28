-- uses: typed_links
-- Each node takes the least label among its neighbours until nothing changes.
WITH RECURSIVE quiet AS MATERIALIZED (
    SELECT * FROM typed_links WHERE road_type NOT IN ('A Road', 'B Road')
), steps AS MATERIALIZED (
    SELECT unnest([start_node, end_node]) AS node, unnest([end_node, start_node]) AS neighbour FROM quiet
), labels (node, label) USING KEY (node) AS (
    SELECT DISTINCT node, node FROM steps
    UNION ALL
    SELECT steps.neighbour, min(news.label)
    FROM labels AS news
    JOIN steps ON steps.node = news.node
    JOIN recurring.labels AS known ON known.node = steps.neighbour AND known.label > news.label
    GROUP BY steps.neighbour
)
SELECT min(link_id) AS island_id, count(*) AS n_links, n_nodes, coalesce(sum(length_m), 0) AS length_m
FROM quiet
JOIN (SELECT *, count(*) OVER (PARTITION BY label) AS n_nodes FROM labels) ON node = start_node
GROUP BY label, n_nodes
