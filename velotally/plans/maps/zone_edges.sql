WITH rings AS (
    SELECT object_id, zone_name, unnest(rings) AS ring
    FROM monitoring_zones
    WHERE zone_name IS NOT NULL
        AND list_count(rings) = len(rings)
        AND len([point FOR point IN flatten(rings) IF point.x IS NULL OR point.y IS NULL]) = 0
)
SELECT
    object_id, zone_name, start.x AS x1, start.y AS y1, finish.x AS x2, finish.y AS y2,
    min(start.x) OVER (PARTITION BY object_id) AS zone_west
FROM (SELECT object_id, zone_name, unnest(ring) AS start, unnest(ring[2:] || ring[:1]) AS finish FROM rings)
