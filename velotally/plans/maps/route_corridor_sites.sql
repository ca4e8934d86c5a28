-- uses: route_segments, site_dimension
WITH distances AS (
    SELECT
        route_id,
        site_id,
        ((easting - x1) * (x2 - x1) + (northing - y1) * (y2 - y1)) / nullif(length ** 2, 0) AS projection,
        least(greatest(coalesce(projection, 0), 0), 1) AS along,
        sqrt((easting - x1 - along * (x2 - x1)) ** 2 + (northing - y1 - along * (y2 - y1)) ** 2) AS metres
    FROM site_dimension
    JOIN route_segments
        ON easting BETWEEN least(x1, x2) - 50 AND greatest(x1, x2) + 50
        AND northing BETWEEN least(y1, y2) - 50 AND greatest(y1, y2) + 50
)
SELECT near.route_id, near.site_id, min(metres) AS distance_m, count(opening.route_id) > 0 AS is_recorded
FROM distances AS near
LEFT JOIN route_openings AS opening ON opening.route_id = near.route_id AND opening.site_id = near.site_id
WHERE metres <= 50
GROUP BY near.route_id, near.site_id
