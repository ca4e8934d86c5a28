-- uses: count_facts
WITH staged AS (
    SELECT
        programme, site_id, wave, survey_date, weather, start_time, day_type,
        survey_round, direction, path_type, travel_mode, count_value
    FROM count_facts
)
(SELECT * FROM staged WHERE programme = 'strategic' ORDER BY ALL NULLS LAST LIMIT 100)
UNION ALL
(SELECT * FROM staged WHERE programme = 'cycleways' ORDER BY ALL NULLS LAST LIMIT 100)
