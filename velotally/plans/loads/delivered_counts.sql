-- uses: winning_deliveries, parse_count_files
SELECT programme, parsed.* EXCLUDE (delivery_id, line_no), source_file
FROM parse_count_files AS parsed
JOIN winning_deliveries USING (delivery_id)
