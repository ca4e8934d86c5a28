-- uses: repair_count_records
-- The values of each record that has any, as a map from its file's header names.
WITH records AS (
    SELECT
        delivery_id,
        line_no,
        min(line_no) OVER (PARTITION BY delivery_id) = line_no AS is_header,
        regexp_extract_all(record || ',', '((?:[^",]|"[^"]*")*),', 1) AS fields
    FROM repair_count_records
    WHERE status <> 'rejected'
), fields AS (
    SELECT *, if(regexp_full_match(raw, '(?s)".*"'), replace(raw[2:-2], '""', '"'), raw) AS value
    FROM (SELECT * EXCLUDE fields, generate_subscripts(fields, 1) AS position, unnest(fields) AS raw FROM records)
), headers AS (
    SELECT delivery_id, value AS name, min(position) AS position
    FROM fields
    WHERE is_header
        AND value IN ('Wave', 'SiteID', 'Date', 'Weather', 'Time', 'Day', 'Round', 'Direction', 'Path', 'Mode', 'Count')
    GROUP BY ALL
)
SELECT delivery_id, line_no, map(list(name), list(value)) AS field
FROM fields
JOIN headers USING (delivery_id, position)
WHERE NOT is_header AND value NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null', 'None')
GROUP BY ALL
