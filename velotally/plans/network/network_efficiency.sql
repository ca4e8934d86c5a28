-- uses: citywide_totals
-- Nine significant digits make values that differ only by rounding errors equal.
SELECT
    area.wave,
    area.functional_area,
    area.cycle_km_per_km,
    overall.cycle_km_per_km AS overall_km_per_km,
    dense_rank() OVER (PARTITION BY area.wave ORDER BY printf('%.8e', area.cycle_km_per_km)::DOUBLE DESC)
        AS intensity_rank,
    coalesce(area.cycle_km_per_km < overall_km_per_km - 1e-9 * abs(overall_km_per_km), false) AS below_overall
FROM citywide_totals AS area
JOIN citywide_totals AS overall ON overall.wave IS NOT DISTINCT FROM area.wave AND overall.scope = 'all'
WHERE area.scope = 'area' AND area.cycle_km_per_km IS NOT NULL
