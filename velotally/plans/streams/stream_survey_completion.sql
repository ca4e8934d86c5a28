WITH arrivals AS (
    SELECT site_id, wave, survey_round, start_time, min(loaded_at) AS arrival
    FROM strategic_counts
    WHERE site_id IS NOT NULL AND count_value IS NOT NULL
        AND hour(start_time::TIME) BETWEEN 6 AND 21 AND epoch(start_time::TIME) % 900 = 0
    GROUP BY ALL
)
SELECT
    site_id, wave, survey_round,
    count(*) AS n_slots,
    min(arrival) AS first_loaded_at,
    if(n_slots = 64, max(arrival), NULL) AS completed_at
FROM arrivals
GROUP BY site_id, wave, survey_round
