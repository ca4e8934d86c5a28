-- uses: count_facts
-- The mean of the day totals is the sum of all counts over the number of days.
SELECT
    programme,
    try_cast(regexp_extract(wave, '^\d{4}') AS BIGINT) AS year,
    wave, site_id, road_type, functional_area, borough, longitude, latitude, direction,
    sum(count_value) / count(DISTINCT [survey_round]) AS avg_weekday_daily_flow,
    count(DISTINCT [survey_round]) AS n_rounds
FROM count_facts
WHERE day_type = 'Weekday' AND hour(start_time::TIME) BETWEEN 6 AND 21
GROUP BY ALL
