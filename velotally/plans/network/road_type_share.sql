-- uses: cycle_km_volume
SELECT
    wave,
    road_type,
    sum(weekday_cycle_km) AS cycle_km,
    cycle_km / nullif(sum(cycle_km) OVER (PARTITION BY wave), 0) AS share
FROM cycle_km_volume
WHERE weekday_cycle_km IS NOT NULL
GROUP BY wave, road_type
