-- uses: classify_file_lines
-- A field is any run of plain characters and quoted stretches.
WITH RECURSIVE lines AS MATERIALIZED (
    SELECT
        delivery_id,
        line_no,
        row_number() OVER (PARTITION BY delivery_id ORDER BY line_no) AS position,
        regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') AS text,
        regexp_full_match(text, '(([^",]|"[^"]*")*,){10}([^",]|"[^"]*")*') AS is_whole
    FROM classify_file_lines
    WHERE kind <> 'blank'
), fragments AS MATERIALIZED (
    SELECT *, lag(position) OVER (PARTITION BY delivery_id ORDER BY position) IS DISTINCT FROM position - 1 AS opens_run
    FROM lines
    WHERE NOT is_whole
), buffers AS (
    SELECT delivery_id, position, line_no, text FROM fragments WHERE opens_run
    UNION ALL
    SELECT delivery_id, position, if(restarts, own_line_no, first_line_no), if(restarts, own_text, joined)
    FROM (
        SELECT
            fragment.delivery_id,
            fragment.position,
            fragment.line_no AS own_line_no,
            fragment.text AS own_text,
            buffers.line_no AS first_line_no,
            buffers.text || fragment.text AS joined,
            regexp_full_match(buffers.text, '(([^",]|"[^"]*")*,){10}([^",]|"[^"]*")*')
                OR regexp_matches(joined, '^(([^",]|"[^"]*")*,){11}') AS restarts
        FROM buffers
        JOIN fragments AS fragment
            ON fragment.delivery_id = buffers.delivery_id AND fragment.position = buffers.position + 1
    )
)
SELECT delivery_id, line_no, text AS record, 'ok' AS status, 1::BIGINT AS n_lines FROM lines WHERE is_whole
UNION ALL
SELECT
    delivery_id,
    line_no,
    arg_max(text, position) AS record,
    if(regexp_full_match(record, '(([^",]|"[^"]*")*,){10}([^",]|"[^"]*")*'), 'merged', 'rejected'),
    count(*)
FROM buffers
GROUP BY delivery_id, line_no
