WITH centred AS (
    SELECT * EXCLUDE (source_file, loaded_at), median(count_value::DOUBLE) OVER peers AS median_count
    FROM strategic_counts
    WHERE site_id IS NOT NULL AND start_time IS NOT NULL AND count_value IS NOT NULL
    WINDOW peers AS (PARTITION BY site_id, direction, path_type, travel_mode, day_type, start_time[:2])
    QUALIFY count(*) OVER peers >= 12
)
SELECT *, median(abs(count_value - median_count)) OVER peers AS median_deviation
FROM centred
WINDOW peers AS (PARTITION BY site_id, direction, path_type, travel_mode, day_type, start_time[:2])
QUALIFY abs(count_value - median_count) > 10 * greatest(median_deviation, 1)
