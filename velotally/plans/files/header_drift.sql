-- uses: classify_file_lines
WITH first_lines AS (
    SELECT delivery_id, regexp_replace(arg_min(line, line_no), '^[ \t]+|[ \t]+$', '', 'g') AS line
    FROM classify_file_lines
    WHERE kind <> 'blank'
    GROUP BY delivery_id
), headers AS (
    SELECT
        delivery_id,
        file_key,
        coalesce(string_split(replace(line, '"', ''), ','), []) AS names,
        ['Wave', 'SiteID', 'Date', 'Weather', 'Time', 'Day', 'Round', 'Direction', 'Path', 'Mode', 'Count'] AS expected
    FROM count_files
    LEFT JOIN first_lines USING (delivery_id)
    WHERE ends_with(file_key, '.csv')
)
SELECT
    delivery_id,
    file_key,
    CASE
        WHEN len(names) = 0 THEN 'empty'
        WHEN names = expected THEN 'ok'
        WHEN list_sort(names) = list_sort(expected) THEN 'reordered'
        ELSE 'changed'
    END AS status,
    coalesce(array_to_string([name FOR name IN expected IF NOT list_contains(names, name)], '|'), '') AS missing_names,
    coalesce(array_to_string([name FOR name IN names IF NOT list_contains(expected, name)], '|'), '') AS extra_names
FROM headers
