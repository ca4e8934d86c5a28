SELECT DISTINCT ON (link_id)
    *,
    CASE
        WHEN road_function IN ('Local Road', 'Local Access Road') THEN 'Local Street'
        WHEN road_function = 'Restricted Local Access Road' THEN 'Motor vehicle-free'
        ELSE coalesce(road_function, 'Unclassified')
    END AS road_type
FROM road_links
