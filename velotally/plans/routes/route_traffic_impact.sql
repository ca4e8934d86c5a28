-- uses: excluded_modes
WITH days AS (
    SELECT
        site_id,
        try_cast(regexp_extract(wave, '^\d{4}') AS BIGINT) AS year,
        coalesce(
            sum(count_value) FILTER (travel_mode = 'All motor vehicles'),
            sum(count_value) FILTER (travel_mode <> 'All motor vehicles')
        ) AS total
    FROM cycleway_counts
    WHERE travel_mode IN (SELECT travel_mode FROM excluded_modes WHERE programme = 'cycleways')
        AND count_value IS NOT NULL AND day_type = 'Weekday' AND hour(start_time::TIME) BETWEEN 6 AND 21
    GROUP BY site_id, wave, survey_round
), openings AS (
    SELECT route_id, site_id, min(opening_year) AS opening_year FROM route_openings GROUP BY ALL
), pairs AS (
    SELECT
        route_id,
        avg(total) FILTER (year < opening_year) AS earlier,
        avg(total) FILTER (year > opening_year) AS later
    FROM openings
    JOIN days USING (site_id)
    GROUP BY route_id, site_id
)
SELECT
    route_id,
    count(*) AS n_sites,
    sum(earlier) AS motor_before,
    sum(later) AS motor_after,
    motor_after / nullif(motor_before, 0) AS motor_ratio
FROM pairs
WHERE COLUMNS(*) IS NOT NULL
GROUP BY route_id
