-- uses: winning_deliveries, delivered_counts, all_counts
WITH held AS (
    SELECT programme, source_file, * EXCLUDE (programme, source_file, loaded_at) FROM all_counts
), offered AS (
    SELECT programme, source_file, * EXCLUDE (programme, source_file) FROM delivered_counts
), fates AS (
    SELECT programme, source_file, 'unchanged' AS fate FROM (FROM held INTERSECT ALL FROM offered)
    UNION ALL
    SELECT programme, source_file, 'removed' FROM (FROM held EXCEPT ALL FROM offered)
    UNION ALL
    SELECT programme, source_file, 'added' FROM (FROM offered EXCEPT ALL FROM held)
)
SELECT
    programme,
    source_file,
    delivery_id,
    count(*) FILTER (fate = 'unchanged') AS n_unchanged,
    count(*) FILTER (fate = 'removed') AS n_removed,
    count(*) FILTER (fate = 'added') AS n_added
FROM winning_deliveries
SEMI JOIN held USING (programme, source_file)
LEFT JOIN fates USING (programme, source_file)
GROUP BY ALL
