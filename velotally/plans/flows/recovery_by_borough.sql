-- uses: site_year_flow, site_dimension
SELECT
    programme,
    borough,
    later.year,
    count(*) AS n_sites,
    sum(base.flow) AS base_flow,
    sum(later.flow) AS flow,
    100 * sum(later.flow) / nullif(base_flow, 0) AS recovery_index
FROM site_year_flow AS later
JOIN site_year_flow AS base USING (programme, site_id)
JOIN site_dimension USING (site_id)
WHERE base.year = 2019 AND later.year > 2019
GROUP BY programme, borough, later.year
