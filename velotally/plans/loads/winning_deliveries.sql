-- uses: discover_count_files
SELECT programme, file_name AS source_file, delivery_id
FROM count_files
JOIN discover_count_files USING (file_key)
WHERE ends_with(file_key, '.csv')
QUALIFY row_number() OVER (PARTITION BY programme, file_name ORDER BY published_at DESC, delivery_id DESC) = 1
