-- uses: site_year_flow, site_dimension, current_sites
WITH panel AS (
    SELECT
        functional_area, site_id, year, flow, dense_rank() OVER (PARTITION BY functional_area ORDER BY year) AS year_no
    FROM site_year_flow
    JOIN site_dimension USING (site_id)
    JOIN current_sites USING (site_id)
    WHERE programme = 'strategic' AND on_panel = 1 AND functional_area IS NOT NULL
), links AS (
    SELECT
        later.functional_area,
        later.year,
        count(earlier.flow) AS n_matched,
        sum(later.flow) FILTER (earlier.flow IS NOT NULL) AS later_total,
        sum(earlier.flow) AS earlier_total,
        if(later_total > 0 AND earlier_total > 0, later_total / earlier_total, NULL) AS link_ratio
    FROM panel AS later
    LEFT JOIN panel AS earlier ON earlier.site_id = later.site_id AND earlier.year_no = later.year_no - 1
    GROUP BY later.functional_area, later.year
)
SELECT
    functional_area,
    year,
    n_matched,
    link_ratio,
    100 * coalesce(product(link_ratio) OVER (PARTITION BY functional_area ORDER BY year), 1) AS flow_index
FROM links
