-- uses: current_sites
-- The maps hold what each area code and road code stands for.
SELECT
    'area' AS lookup,
    split_part(area_text, ' ', 1) AS prefix,
    coalesce(MAP {'01': 'Central', '02': 'Inner', '03': 'Outer'}[prefix], 'Unknown') AS description
FROM current_sites
WHERE area_text IS NOT NULL
UNION
SELECT
    'road',
    split_part(road_text, ' ', 1) AS prefix,
    coalesce(
        MAP {
            '01': 'A Road',
            '02': 'B Road',
            '03': 'Minor Road',
            '04': 'Local Street',
            '05': 'Motor vehicle-free',
            '0': 'Unclassified'
        }[prefix],
        'Unknown'
    )
FROM current_sites
WHERE road_text IS NOT NULL
