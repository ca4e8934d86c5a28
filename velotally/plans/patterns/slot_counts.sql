-- uses: strategic_count_facts
-- The weekday strategic counts in the day's 64 quarter hours, which are numbered from 0.
SELECT
    site_id, wave, survey_round, direction, functional_area, count_value,
    (epoch(start_time::TIME) / 900 - 24)::BIGINT AS slot
FROM strategic_count_facts
WHERE site_id IS NOT NULL AND day_type = 'Weekday' AND epoch(start_time::TIME) % 900 = 0 AND slot BETWEEN 0 AND 63
