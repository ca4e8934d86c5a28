-- uses: revised_counts, excluded_modes
SELECT programme, site_id, wave, direction, avg(total) AS flow
FROM (
    SELECT programme, site_id, wave, direction, survey_round, sum(count_value) AS total
    FROM revised_counts
    ANTI JOIN excluded_modes USING (programme, travel_mode)
    WHERE count_value IS NOT NULL AND travel_mode IS NOT NULL
        AND day_type = 'Weekday' AND hour(start_time::TIME) BETWEEN 6 AND 21
    GROUP BY ALL
)
GROUP BY ALL
