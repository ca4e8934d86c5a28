-- uses: current_sites, site_code_lookups
SELECT
    site_id,
    location_description,
    borough,
    (
        SELECT description FROM site_code_lookups WHERE lookup = 'area' AND starts_with(area_text || ' ', prefix || ' ')
    ) AS functional_area,
    (
        SELECT description FROM site_code_lookups WHERE lookup = 'road' AND starts_with(road_text || ' ', prefix || ' ')
    ) AS road_type,
    easting,
    northing,
    latitude,
    longitude
FROM current_sites
