-- uses: strategic_count_facts
SELECT
    functional_area,
    row_number() OVER (PARTITION BY functional_area ORDER BY avg(count_value) DESC, start_time) AS slot_rank,
    start_time,
    avg(count_value) AS mean_count,
    count(*) AS n_rows
FROM strategic_count_facts
WHERE day_type = 'Weekday' AND functional_area IS NOT NULL AND epoch(start_time::TIME) % 900 = 0
GROUP BY functional_area, start_time
QUALIFY slot_rank <= 5
