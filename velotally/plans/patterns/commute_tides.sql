-- uses: strategic_count_facts
WITH riders AS (
    SELECT
        site_id,
        wave[:4]::BIGINT AS year,
        direction,
        sum(if(hour(start_time::TIME) BETWEEN 7 AND 9, count_value, 0)) AS morning,
        sum(if(hour(start_time::TIME) BETWEEN 16 AND 18, count_value, 0)) AS evening
    FROM strategic_count_facts
    WHERE day_type = 'Weekday' AND site_id IS NOT NULL AND direction IS NOT NULL AND count_value >= 0
        AND regexp_matches(wave, '^\d{4}')
    GROUP BY ALL
), tides AS (
    SELECT
        site_id,
        year,
        first(direction ORDER BY morning DESC, direction) FILTER (morning > 0) AS morning_direction,
        max(morning) / nullif(sum(morning), 0) AS morning_share,
        first(direction ORDER BY evening DESC, direction) FILTER (evening > 0) AS evening_direction,
        max(evening) / nullif(sum(evening), 0) AS evening_share
    FROM riders
    GROUP BY site_id, year
)
SELECT
    tides.*,
    tides.morning_direction <> tides.evening_direction AS is_tidal,
    tides.morning_direction <> base.morning_direction AS has_turned
FROM tides
LEFT JOIN tides AS base ON base.site_id = tides.site_id AND base.year = 2019
