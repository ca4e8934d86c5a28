-- uses: site_code_lookups, count_facts, daily_flows, flow_change, cycle_intensity
SELECT 'network_lengths' AS model, 'table' AS kind, count(*) AS n_rows FROM network_lengths
UNION ALL SELECT 'staged_sites', 'view', count(*) FROM current_sites
UNION ALL SELECT 'area_lookup', 'table', count(*) FROM site_code_lookups WHERE lookup = 'area'
UNION ALL SELECT 'road_lookup', 'table', count(*) FROM site_code_lookups WHERE lookup = 'road'
UNION ALL SELECT 'site_dimension', 'table', count(*) FROM site_dimension
UNION ALL SELECT 'staged_strategic', 'view', count(*) FROM count_facts WHERE programme = 'strategic'
UNION ALL SELECT 'strategic_fact', 'view', count(*) FROM count_facts WHERE programme = 'strategic'
UNION ALL SELECT 'strategic_count_facts', 'table', count(*) FROM count_facts WHERE programme = 'strategic'
UNION ALL SELECT 'strategic_daily_flow', 'view', count(*) FROM daily_flows WHERE programme = 'strategic'
UNION ALL SELECT 'staged_cycleways', 'view', count(*) FROM count_facts WHERE programme = 'cycleways'
UNION ALL SELECT 'cycleway_fact', 'view', count(*) FROM count_facts WHERE programme = 'cycleways'
UNION ALL SELECT 'cycleway_count_facts', 'table', count(*) FROM count_facts WHERE programme = 'cycleways'
UNION ALL SELECT 'cycleway_daily_flow', 'view', count(*) FROM daily_flows WHERE programme = 'cycleways'
UNION ALL SELECT 'combined_flow', 'view', count(*) FROM combined_flow
UNION ALL SELECT 'flow_change', 'view', count(*) FROM flow_change
UNION ALL SELECT 'cycle_km_volume', 'view', count(*) FROM cycle_km_volume
UNION ALL SELECT 'cycle_intensity', 'view', count(*) FROM cycle_intensity
