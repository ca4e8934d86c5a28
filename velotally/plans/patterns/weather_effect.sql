-- uses: strategic_count_facts
WITH cells AS (
    SELECT
        functional_area,
        avg(count_value) FILTER (sky LIKE 'dry%') AS dry,
        avg(count_value) FILTER (sky LIKE 'wet%' OR sky LIKE 'showers%') AS wet
    FROM (SELECT *, trim(lower(weather), ' ') AS sky FROM strategic_count_facts)
    WHERE site_id IS NOT NULL AND day_type = 'Weekday'
    GROUP BY functional_area, site_id, wave, direction, path_type, travel_mode, start_time
)
SELECT
    functional_area,
    count(*) AS n_cells,
    sum(dry) AS dry_total,
    sum(wet) AS wet_total,
    wet_total / nullif(dry_total, 0) AS wet_to_dry
FROM cells
WHERE dry IS NOT NULL AND wet IS NOT NULL
GROUP BY functional_area
