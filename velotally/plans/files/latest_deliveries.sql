-- uses: programme_keys
SELECT programme, file_name AS source_file, last(delivery_id ORDER BY published_at, delivery_id) AS delivery_id
FROM count_files
JOIN programme_keys USING (file_key)
WHERE ends_with(file_key, '.csv')
GROUP BY ALL
