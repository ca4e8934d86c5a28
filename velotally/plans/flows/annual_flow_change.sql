-- uses: site_year_flow
SELECT
    programme,
    site_id,
    year,
    flow,
    flow_2019,
    flow_2015,
    round((flow - flow_2019) / nullif(flow_2019, 0) * 100, 2) AS pct_change_since_2019,
    round((flow - flow_2015) / nullif(flow_2015, 0) * 100, 2) AS pct_change_since_2015,
    year = max(year) OVER (PARTITION BY programme, site_id) AS is_latest
FROM site_year_flow
LEFT JOIN (SELECT programme, site_id, flow AS flow_2019 FROM site_year_flow WHERE year = 2019)
    USING (programme, site_id)
LEFT JOIN (SELECT programme, site_id, flow AS flow_2015 FROM site_year_flow WHERE year = 2015)
    USING (programme, site_id)
