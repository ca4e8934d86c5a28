-- uses: site_year_flow, site_lineage
SELECT programme, origin_id, year, count(*) AS n_sites, avg(flow) AS flow
FROM (
    SELECT *, coalesce((SELECT origin_id FROM site_lineage WHERE site_id = counted.site_id), site_id) AS origin_id
    FROM site_year_flow AS counted
)
GROUP BY programme, origin_id, year
