WITH files AS (
    SELECT delivery_id, string_split_regex(regexp_replace(body, '^\x{FEFF}', ''), '\r\n|\n|\r') AS pieces
    FROM count_files
), lines AS (
    SELECT delivery_id, len(pieces) AS n_pieces, generate_subscripts(pieces, 1) AS line_no, unnest(pieces) AS line
    FROM files
)
SELECT
    delivery_id,
    line_no,
    line,
    len(string_split(line, ',')) AS n_fields,
    CASE
        WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
        WHEN n_fields < 11 THEN 'short'
        WHEN n_fields = 11 THEN 'complete'
        ELSE 'long'
    END AS kind
FROM lines
WHERE line_no < n_pieces OR line <> ''
