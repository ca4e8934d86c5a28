-- uses: all_counts
-- Slots -1 and 64 fence the day, so that every gap lies between two present slots.
WITH series AS (
    SELECT
        programme, site_id, wave, survey_round, direction,
        list(DISTINCT slot::BIGINT) FILTER (count_value IS NOT NULL AND slot % 1 = 0 AND slot BETWEEN 0 AND 63) AS slots
    FROM (SELECT *, epoch(start_time::TIME) / 900 - 24 AS slot FROM all_counts)
    WHERE site_id IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT
        *,
        lead(slot) OVER (PARTITION BY programme, site_id, wave, survey_round, direction ORDER BY slot) - slot - 1 AS gap
    FROM (SELECT * EXCLUDE slots, unnest(list_concat([-1, 64], coalesce(slots, []))) AS slot FROM series)
)
SELECT
    programme, site_id, wave, survey_round, direction,
    count(*) - 2 AS n_present,
    max(gap) AS longest_gap,
    (TIME '06:15:00' + to_minutes(15 * min(slot) FILTER (gap > 0)))::VARCHAR AS first_missing
FROM gaps
GROUP BY ALL
