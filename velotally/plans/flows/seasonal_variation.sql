-- uses: wave_flows
SELECT
    programme,
    site_id,
    year,
    avg(flow) FILTER (season = 'spring') AS spring_flow,
    avg(flow) FILTER (season = 'autumn') AS autumn_flow,
    (autumn_flow - spring_flow) / nullif(spring_flow, 0) * 100 AS pct_difference
FROM (SELECT *, regexp_extract(lower(wave), 'spring|summer|autumn|winter') AS season FROM wave_flows)
WHERE site_id IS NOT NULL AND year IS NOT NULL AND season IN ('spring', 'autumn')
GROUP BY programme, site_id, year
