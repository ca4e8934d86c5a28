-- uses: route_before_after, site_year_flow, site_dimension
WITH placed AS (
    SELECT programme, site_id, year, flow, functional_area FROM site_year_flow JOIN site_dimension USING (site_id)
), controls AS (
    SELECT functional_area, year, avg(flow) AS level
    FROM placed
    ANTI JOIN route_openings USING (site_id)
    WHERE programme = 'strategic'
    GROUP BY ALL
)
SELECT site_id, functional_area, opening_year, year, flow, level
FROM placed
JOIN route_before_after USING (site_id)
JOIN controls USING (functional_area, year)
WHERE programme = 'cycleways'
