-- uses: cycle_km_totals
SELECT wave, if(over_areas, 'all', 'area') AS scope, * EXCLUDE (wave, over_waves, over_areas)
FROM cycle_km_totals
WHERE NOT over_waves AND total_network_km IS NOT NULL
