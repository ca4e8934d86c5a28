-- uses: strategic_count_facts
SELECT
    functional_area,
    road_type,
    hour(start_time::TIME) AS hour_of_day,
    avg(count_value) FILTER (day_type = 'Weekday') AS weekday_mean,
    avg(count_value) FILTER (day_type = 'Weekend') AS weekend_mean,
    weekend_mean / nullif(weekday_mean, 0) AS weekend_ratio
FROM strategic_count_facts
WHERE start_time IS NOT NULL AND functional_area IS NOT NULL AND road_type IS NOT NULL
    AND day_type IN ('Weekday', 'Weekend')
GROUP BY functional_area, road_type, hour_of_day
