-- uses: all_counts, excluded_modes, site_dimension
SELECT
    programme,
    wave[:4]::BIGINT AS year,
    functional_area,
    lower(trim(travel_mode, ' ')) AS mode_name,
    sum(count_value)::BIGINT AS total_count,
    total_count / nullif(sum(total_count) OVER (PARTITION BY programme, year, functional_area), 0) AS share
FROM all_counts
LEFT JOIN site_dimension USING (site_id)
WHERE count_value IS NOT NULL AND regexp_matches(wave, '^\d{4}')
    AND mode_name NOT IN (SELECT lower(travel_mode) FROM excluded_modes WHERE programme = 'cycleways')
GROUP BY programme, year, functional_area, mode_name
