-- uses: site_records
SELECT * EXCLUDE (file_key, record_no, is_empty)
FROM site_records
WHERE NOT is_empty
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY file_key, record_no) = 1
