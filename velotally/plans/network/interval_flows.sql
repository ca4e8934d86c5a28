-- uses: count_facts
SELECT
    wave, functional_area, road_type, site_id,
    avg(count_value) AS flow,
    avg(count_value) FILTER (loaded_at < TIMESTAMPTZ '2025-01-01 00:00:00+00') AS published_flow
FROM count_facts
WHERE programme = 'strategic' AND day_type = 'Weekday'
GROUP BY ALL
