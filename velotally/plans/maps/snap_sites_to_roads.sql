-- uses: site_dimension, nearest_links
SELECT site_id, link_id, distance_m, link.road_type AS mapped_road_type, site.road_type AS declared_road_type
FROM site_dimension AS site
LEFT JOIN nearest_links AS link ON x = easting AND y = northing
WHERE easting IS NOT NULL AND northing IS NOT NULL
