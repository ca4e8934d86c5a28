-- A token is one field with the comma or line ending that follows it.
WITH files AS (
    SELECT
        file_key,
        regexp_extract_all(
            regexp_replace(body, '^\x{FEFF}', '') || chr(10), '("([^"]|"")*")?[^,\r\n]*(,|[\r\n]+)'
        ) AS tokens
    FROM (SELECT file_key, regexp_replace(body, '^(\x{FEFF}?)[\r\n]+', '\1') AS body FROM site_files)
    WHERE ends_with(file_key, '.csv')
), tokens AS (
    SELECT
        *,
        regexp_replace(token, '(,|[\r\n]+)$', '') AS raw,
        count(*) FILTER (NOT ends_with(token, ',')) OVER (
            PARTITION BY file_key ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS record_no
    FROM (SELECT file_key, generate_subscripts(tokens, 1) AS token_no, unnest(tokens) AS token FROM files)
), fields AS (
    SELECT
        file_key,
        record_no,
        row_number() OVER (PARTITION BY file_key, record_no ORDER BY token_no) AS position,
        if(regexp_full_match(raw, '(?s)".*"'), replace(raw[2:-2], '""', '"'), raw) AS value
    FROM tokens
), headers AS (
    SELECT file_key, value AS name, min(position) AS position FROM fields WHERE record_no = 0 GROUP BY ALL
), readings AS (
    SELECT
        file_key,
        record_no,
        name,
        value,
        try_cast(regexp_extract(value, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS number
    FROM fields
    JOIN headers USING (file_key, position)
    WHERE record_no > 0 AND value NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null', 'None')
), records AS (
    SELECT
        file_key,
        record_no,
        map(list(name), list(value)) AS field,
        map(list(name), list(if(isfinite(number), number, NULL))) AS numbers
    FROM readings
    GROUP BY file_key, record_no
)
SELECT
    file_key,
    record_no,
    field['Site ID'] AS site_id,
    field['Location description'] AS location_description,
    field['Borough'] AS borough,
    field['Functional area for monitoring'] AS area_text,
    field['Road type'] AS road_text,
    try_cast(regexp_extract(field['Is it on the strategic CIO panel?'], '^([+-]?\d+)(\.0+)?$', 1) AS BIGINT)
        AS on_panel,
    field['Old site ID (legacy)'] AS old_site_id,
    numbers['Easting (UK Grid)'] AS easting,
    numbers['Northing (UK Grid)'] AS northing,
    numbers['Latitude'] AS latitude,
    numbers['Longitude'] AS longitude,
    coalesce(site_id, location_description, borough, area_text, road_text, old_site_id) IS NULL
        AND coalesce(on_panel, easting, northing, latitude, longitude) IS NULL AS is_empty
FROM (SELECT DISTINCT file_key, record_no FROM fields WHERE record_no > 0)
LEFT JOIN records USING (file_key, record_no)
