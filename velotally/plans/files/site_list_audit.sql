-- uses: site_records
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY is_empty, site_id ORDER BY file_key, record_no) AS copy_no
    FROM site_records
)
SELECT
    file_key,
    NOT ends_with(file_key, '.csv') AS refused,
    count(copy_no) AS n_read,
    count(*) FILTER (is_empty) AS n_empty,
    count(*) FILTER (NOT is_empty AND copy_no = 1) AS n_kept,
    count(*) FILTER (NOT is_empty AND copy_no > 1) AS n_repeats
FROM site_files
LEFT JOIN numbered USING (file_key)
GROUP BY file_key
