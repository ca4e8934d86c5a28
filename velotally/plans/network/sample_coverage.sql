-- uses: cycle_km_volume, network_coverage
SELECT
    waves.wave,
    area.functional_area,
    n_road_types - count(group_length_km) AS n_unsampled_strata,
    coalesce(sum(group_length_km), 0) AS sampled_km,
    network_km,
    sampled_km / nullif(network_km, 0) AS sampled_share,
    coalesce(sum(weekday_cycle_km), 0) / nullif(network_km, 0) AS cycle_km_per_network_km
FROM (SELECT DISTINCT wave FROM cycle_km_volume) AS waves
CROSS JOIN network_coverage AS area
LEFT JOIN cycle_km_volume AS stratum
    ON stratum.wave IS NOT DISTINCT FROM waves.wave AND stratum.functional_area = area.functional_area
GROUP BY waves.wave, area.functional_area, n_road_types, network_km
