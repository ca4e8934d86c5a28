-- uses: classify_file_lines, repair_count_records, parse_count_files
WITH survivors AS (
    SELECT delivery_id, 1 AS stage_no FROM classify_file_lines
    UNION ALL
    SELECT delivery_id, 2 FROM classify_file_lines WHERE kind <> 'blank'
    UNION ALL
    SELECT delivery_id, 3 FROM repair_count_records WHERE status <> 'rejected'
    UNION ALL
    SELECT delivery_id, 4 FROM repair_count_records WHERE status <> 'rejected'
    QUALIFY row_number() OVER (PARTITION BY delivery_id) > 1
    UNION ALL
    SELECT delivery_id, 5 FROM parse_count_files
    UNION ALL
    SELECT delivery_id, 6 FROM (SELECT DISTINCT * EXCLUDE line_no FROM parse_count_files)
), sizes AS (
    SELECT stages.delivery_id, stages.stage_no, count(survivors.stage_no) AS n_rows
    FROM (SELECT delivery_id, unnest(range(1, 7)) AS stage_no FROM count_files) AS stages
    LEFT JOIN survivors ON survivors.delivery_id = stages.delivery_id AND survivors.stage_no = stages.stage_no
    GROUP BY ALL
)
SELECT
    delivery_id,
    stage_no,
    ['lines', 'non_blank', 'repaired', 'data', 'non_empty', 'distinct'][stage_no] AS stage,
    n_rows,
    coalesce(lag(n_rows) OVER (PARTITION BY delivery_id ORDER BY stage_no) - n_rows, 0) AS n_removed
FROM sizes
