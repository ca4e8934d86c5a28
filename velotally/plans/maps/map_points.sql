-- uses: site_dimension, route_segments
-- The points that are laid over roads and zones: sites, and the midpoints of route segments.
SELECT easting AS x, northing AS y FROM site_dimension WHERE easting IS NOT NULL AND northing IS NOT NULL
UNION
SELECT (x1 + x2) / 2, (y1 + y2) / 2 FROM route_segments
