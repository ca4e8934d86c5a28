-- uses: discover_count_files, programme_keys, all_counts
WITH listed AS (
    SELECT programme, file_name, count(*) AS n FROM discover_count_files GROUP BY ALL
), delivered AS (
    SELECT programme, file_name, count(*) AS n FROM count_files JOIN programme_keys USING (file_key) GROUP BY ALL
), loaded AS (
    SELECT programme, source_file AS file_name, count(*) AS n FROM all_counts GROUP BY ALL
)
SELECT
    programme,
    file_name,
    coalesce(listed.n, 0) AS n_listed,
    coalesce(delivered.n, 0) AS n_deliveries,
    coalesce(loaded.n, 0) AS n_lake_rows,
    CASE
        WHEN n_listed = 0 THEN 'unlisted'
        WHEN n_deliveries > 0 THEN if(n_lake_rows > 0, 'revised', 'pending')
        ELSE if(n_lake_rows > 0, 'current', 'missing')
    END AS status
FROM listed
FULL JOIN delivered USING (programme, file_name)
FULL JOIN loaded USING (programme, file_name)
