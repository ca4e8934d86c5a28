-- uses: classify_file_lines
WITH lines AS (
    SELECT
        delivery_id,
        line_no,
        regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') AS text,
        kind = 'complete' AND NOT bool_or(kind = 'short' AND n_fields > 1) OVER so_far AS closes
    FROM classify_file_lines
    WHERE kind IN ('short', 'complete')
    WINDOW so_far AS (PARTITION BY delivery_id ORDER BY line_no)
), numbered AS (
    SELECT *, count(*) FILTER (closes) OVER (PARTITION BY delivery_id ORDER BY line_no) + if(closes, 0, 1) AS record_no
    FROM lines
)
SELECT delivery_id, record_no, string_agg(text, '' ORDER BY line_no) AS record
FROM numbered
GROUP BY delivery_id, record_no
HAVING len(string_split(record, ',')) = 11
