-- uses: parse_count_files
SELECT
    delivery_id,
    file_key,
    count(line_no) AS n_rows,
    n_rows - count(survey_date) AS invalid_dates,
    n_rows - count(path_type) AS missing_path,
    n_rows - count(count_value) AS missing_count
FROM count_files
LEFT JOIN parse_count_files USING (delivery_id)
GROUP BY delivery_id, file_key
