-- uses: growth_status, site_dimension
SELECT
    site_id, location_description, borough, functional_area, latitude, longitude, latest_year, latest_flow, status,
    if(borough IS NULL, NULL, rank() OVER (PARTITION BY borough ORDER BY latest_flow DESC)) AS borough_rank,
    cume_dist() OVER (ORDER BY latest_flow) AS flow_percentile
FROM growth_status
JOIN site_dimension USING (site_id)
