-- uses: cycle_km_volume
-- Totals at every level of wave and area; the two flags tell a total from a null label.
SELECT
    wave,
    functional_area,
    grouping(wave) = 1 AS over_waves,
    grouping(functional_area) = 1 AS over_areas,
    sum(weekday_cycle_km) AS total_cycle_km,
    sum(group_length_km) AS total_network_km,
    total_cycle_km / nullif(total_network_km, 0) AS cycle_km_per_km
FROM cycle_km_volume
GROUP BY CUBE (wave, functional_area)
