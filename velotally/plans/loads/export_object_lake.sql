-- uses: all_counts
SELECT
    if(programme = 'strategic', 'raw/active_counts/', 'raw/cycleways/') || replace(source_file, '.csv', '.parquet')
        AS object_name,
    programme,
    count(*) AS n_rows,
    try_cast(sum(count_value) AS BIGINT) AS total_count,
    min(survey_date) AS first_date,
    max(survey_date) AS last_date,
    min(start_time) AS first_time,
    max(start_time) AS last_time
FROM all_counts
GROUP BY ALL
