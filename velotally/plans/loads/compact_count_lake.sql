-- uses: all_counts
SELECT
    programme,
    try_cast(regexp_extract(wave, '^\d{4}') AS BIGINT) AS year,
    count(*) AS n_rows,
    count(DISTINCT source_file) AS n_source_files,
    count(DISTINCT site_id) AS n_sites,
    try_cast(sum(count_value) AS BIGINT) AS total_count,
    min(survey_date) AS first_date,
    max(survey_date) AS last_date
FROM all_counts
GROUP BY ALL
