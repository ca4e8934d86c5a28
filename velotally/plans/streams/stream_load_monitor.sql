-- uses: all_counts
SELECT
    programme,
    load_date,
    count(*) AS n_rows,
    count(DISTINCT source_file) AS n_files,
    count(*) - count(count_value) AS missing_count,
    count(*) FILTER (load_date - survey_date > 365) AS late_rows
FROM (SELECT *, make_timestamp(epoch_us(loaded_at))::DATE AS load_date FROM all_counts)
GROUP BY programme, load_date
