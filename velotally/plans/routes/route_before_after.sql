-- uses: site_year_flow
WITH openings AS (
    SELECT site_id, min(opening_year) AS opening_year
    FROM route_openings
    WHERE site_id IS NOT NULL AND opening_year IS NOT NULL
    GROUP BY site_id
)
SELECT
    site_id,
    opening_year,
    count(*) FILTER (year < opening_year) AS years_before,
    count(*) FILTER (year > opening_year) AS years_after,
    avg(flow) FILTER (year < opening_year) AS flow_before,
    avg(flow) FILTER (year > opening_year) AS flow_after,
    (flow_after - flow_before) / nullif(flow_before, 0) * 100 AS pct_change
FROM openings
LEFT JOIN (SELECT * FROM site_year_flow WHERE programme = 'cycleways') USING (site_id)
GROUP BY site_id, opening_year
