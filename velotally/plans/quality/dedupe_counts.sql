-- uses: all_counts
SELECT
    * EXCLUDE (weather, day_type),
    count(*) OVER observation AS n_copies,
    coalesce(min(count_value) OVER observation < max(count_value) OVER observation, false) AS has_conflict
FROM all_counts
WINDOW observation AS (
    PARTITION BY programme, site_id, wave, survey_date, start_time, survey_round, direction, path_type, travel_mode
)
QUALIFY row_number() OVER (
    observation ORDER BY count_value IS NULL, loaded_at DESC, count_value DESC, source_file DESC
) = 1
