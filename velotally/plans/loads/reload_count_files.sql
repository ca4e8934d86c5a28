-- uses: winning_deliveries, parse_count_files, named_fields, date_order_check
SELECT
    programme,
    source_file,
    parsed.* EXCLUDE (delivery_id, line_no) REPLACE (
        if(
            n_day_first > n_month_first AND contains(field['Date'], '/') AND survey_date IS NOT NULL,
            coalesce(try_strptime(field['Date'], '%d/%m/%Y')::DATE, survey_date),
            survey_date
        ) AS survey_date
    ),
    coalesce(n_day_first > n_month_first, false) AS reloaded
FROM parse_count_files AS parsed
JOIN winning_deliveries USING (delivery_id)
JOIN named_fields USING (delivery_id, line_no)
LEFT JOIN date_order_check USING (delivery_id)
