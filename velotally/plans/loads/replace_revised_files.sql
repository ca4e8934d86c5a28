-- uses: all_counts, winning_deliveries, revised_counts
WITH earlier AS (
    SELECT programme, source_file, count(*) AS n_rows FROM all_counts GROUP BY ALL
), later AS (
    SELECT programme, source_file, count(*) AS n_rows, sum(count_value) AS total FROM revised_counts GROUP BY ALL
)
SELECT
    programme,
    source_file,
    CASE WHEN delivery_id IS NULL THEN 'kept' WHEN earlier.n_rows IS NULL THEN 'added' ELSE 'replaced' END AS action,
    coalesce(earlier.n_rows, 0) AS rows_before,
    coalesce(later.n_rows, 0) AS rows_after,
    try_cast(later.total AS BIGINT) AS total_count
FROM earlier
FULL JOIN winning_deliveries USING (programme, source_file)
LEFT JOIN later USING (programme, source_file)
