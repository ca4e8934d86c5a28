-- uses: site_dimension, point_zones
SELECT site_id, functional_area AS declared_area, zone_name AS mapped_area, functional_area = zone_name AS agrees
FROM site_dimension
LEFT JOIN point_zones ON x = easting AND y = northing
WHERE easting IS NOT NULL AND northing IS NOT NULL
