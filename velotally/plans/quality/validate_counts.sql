-- uses: all_counts, current_sites
SELECT
    programme,
    source_file,
    CASE
        WHEN (site_id IN (SELECT site_id FROM current_sites)) IS NOT TRUE THEN 'bad_site'
        WHEN regexp_matches(wave, '^\d{4}') IS NOT TRUE THEN 'bad_wave'
        WHEN year(survey_date) IS DISTINCT FROM try_cast(wave[:4] AS BIGINT) THEN 'bad_date'
        WHEN epoch(start_time::TIME) % 900 IS DISTINCT FROM 0 THEN 'bad_time'
        WHEN day_type IS DISTINCT FROM if(isodow(survey_date) <= 5, 'Weekday', 'Weekend') THEN 'bad_day'
        WHEN count_value IS NULL OR count_value < 0 THEN 'bad_count'
        ELSE 'valid'
    END AS outcome,
    count(*) AS n_rows
FROM all_counts
GROUP BY programme, source_file, outcome
