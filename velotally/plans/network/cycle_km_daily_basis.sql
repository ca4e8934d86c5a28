-- uses: wave_flows, network_lengths
SELECT
    wave, functional_area, road_type,
    avg(flow) AS group_avg_flow,
    any_value(length) / 1000 AS group_length_km,
    group_avg_flow * group_length_km AS weekday_cycle_km
FROM wave_flows
LEFT JOIN network_lengths USING (functional_area, road_type)
WHERE programme = 'strategic'
GROUP BY wave, functional_area, road_type
