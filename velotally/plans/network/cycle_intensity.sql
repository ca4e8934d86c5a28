-- uses: cycle_km_totals
SELECT * EXCLUDE (wave, over_waves, over_areas) FROM cycle_km_totals WHERE over_waves AND NOT over_areas
