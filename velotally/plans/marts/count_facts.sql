-- uses: all_counts, excluded_modes, site_dimension
SELECT *
FROM all_counts
ANTI JOIN excluded_modes USING (programme, travel_mode)
LEFT JOIN site_dimension USING (site_id)
WHERE count_value IS NOT NULL AND travel_mode IS NOT NULL
