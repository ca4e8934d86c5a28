-- uses: listed_keys, programme_keys
SELECT
    file_key,
    programme,
    'https://counts.example/' || file_key AS url,
    file_name,
    if(programme = 'cycleways', 'raw/cycleways/', 'raw/active_counts/')
        || replace(file_name, '.csv', '.parquet') AS object_name
FROM programme_keys
SEMI JOIN listed_keys USING (file_key)
