-- uses: listed_keys
-- Every listed or delivered key that belongs to a programme.
SELECT
    file_key,
    CASE
        WHEN contains(file_key, 'Cycleways.csv') THEN 'cycleways'
        WHEN regexp_matches(file_key, '[Ss][Pp][Rr][Ii][Nn][Gg]')
            AND NOT regexp_matches(file_key, '[Aa][Uu][Tt][Uu][Mm][Nn]|Cycleways') THEN 'strategic'
    END AS programme,
    string_split(file_key, '/')[-1] AS file_name
FROM (SELECT file_key FROM listed_keys UNION SELECT file_key FROM count_files)
WHERE programme IS NOT NULL
