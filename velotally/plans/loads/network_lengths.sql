WITH lines AS (
    SELECT string_split(unnest(regexp_extract_all(body, '[^\r\n]+')[2:]), ';') AS fields FROM length_files
), records AS (
    SELECT
        fields[1] AS functional_area,
        CASE coalesce(fields[2], '')
            WHEN '' THEN 'Unclassified'
            WHEN 'Local Road' THEN 'Local Street'
            WHEN 'Local Access Road' THEN 'Local Street'
            WHEN 'Restricted Local Access Road' THEN 'Motor vehicle-free'
            ELSE fields[2]
        END AS road_type,
        try_cast(regexp_extract(fields[3], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS metres
    FROM lines
    WHERE fields[1] <> ''
)
SELECT functional_area, road_type, coalesce(sum(metres) FILTER (isfinite(metres)), 0) AS length
FROM records
GROUP BY functional_area, road_type
