-- uses: count_facts, daily_flows
WITH observations AS (
    SELECT
        site_id, wave, direction, survey_round, start_time,
        last(count_value ORDER BY loaded_at, count_value) AS riders
    FROM count_facts
    WHERE programme = 'strategic' AND day_type = 'Weekday' AND count_value >= 0
        AND hour(start_time::TIME) BETWEEN 6 AND 21 AND epoch(start_time::TIME) % 900 = 0
    GROUP BY site_id, wave, direction, survey_round, start_time, survey_date, path_type, travel_mode
), complete_days AS (
    SELECT [site_id, wave, direction] AS series, sum(riders) AS total
    FROM observations
    GROUP BY series, survey_round
    HAVING count(DISTINCT start_time) = 64
)
SELECT
    site_id, wave, direction, n_rounds,
    count(total) AS n_complete_rounds,
    avg_weekday_daily_flow AS published_flow,
    avg(total) AS cleaned_flow,
    published_flow / nullif(cleaned_flow, 0) AS distortion
FROM daily_flows
LEFT JOIN complete_days ON series IS NOT DISTINCT FROM [site_id, wave, direction]
WHERE programme = 'strategic' AND site_id IS NOT NULL
GROUP BY site_id, wave, direction, n_rounds, avg_weekday_daily_flow
