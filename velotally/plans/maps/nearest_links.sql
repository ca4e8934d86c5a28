-- uses: map_points, link_segments
WITH distances AS (
    SELECT
        x, y, link_id, road_type,
        ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / nullif((x2 - x1) ** 2 + (y2 - y1) ** 2, 0) AS projection,
        least(greatest(coalesce(projection, 0), 0), 1) AS along,
        sqrt((x - x1 - along * (x2 - x1)) ** 2 + (y - y1 - along * (y2 - y1)) ** 2) AS distance_m
    FROM map_points
    JOIN link_segments
        ON x BETWEEN least(x1, x2) - 50 AND greatest(x1, x2) + 50
        AND y BETWEEN least(y1, y2) - 50 AND greatest(y1, y2) + 50
    WHERE distance_m <= 50
    QUALIFY distance_m <= min(distance_m) OVER (PARTITION BY x, y) + 1e-6
)
SELECT DISTINCT ON (x, y) x, y, link_id, road_type, distance_m FROM distances ORDER BY link_id, distance_m
