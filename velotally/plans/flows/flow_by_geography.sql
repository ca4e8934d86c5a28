-- uses: site_year_flow, site_dimension
SELECT
    programme,
    year,
    if(grouping(borough) = 1, 'area', 'borough') AS scope,
    coalesce(functional_area, borough) AS place,
    count(*) AS n_sites,
    avg(flow) AS mean_flow
FROM site_year_flow
JOIN site_dimension USING (site_id)
GROUP BY programme, year, GROUPING SETS (functional_area, borough)
