-- uses: site_dimension
SELECT
    site_id, functional_area, road_type,
    count(*) OVER stratum AS stratum_sites,
    stratum_sites / ((stratum_sites + 9) // 10) AS weight
FROM site_dimension
WINDOW stratum AS (PARTITION BY functional_area, road_type)
QUALIFY row_number() OVER (stratum ORDER BY sha256('audit:' || site_id)) <= (stratum_sites + 9) // 10
