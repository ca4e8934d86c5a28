-- uses: named_fields
SELECT
    delivery_id,
    line_no,
    field['SiteID'] AS site_id,
    field['Wave'] AS wave,
    CASE
        WHEN contains(field['Date'], '0000') THEN NULL
        WHEN regexp_full_match(field['Date'], '\d{4}-\d\d-\d\d') THEN try_strptime(field['Date'], '%Y-%m-%d')
        WHEN regexp_full_match(field['Date'], '\d\d?/\d\d?/\d{4}')
            THEN coalesce(try_strptime(field['Date'], '%m/%d/%Y'), try_strptime(field['Date'], '%d/%m/%Y'))
    END::DATE AS survey_date,
    field['Weather'] AS weather,
    if(
        regexp_full_match(field['Time'], '([01]?\d|2[0-3])(:[0-5]\d){1,2}'), try_cast(field['Time'] AS TIME), NULL
    )::VARCHAR AS start_time,
    field['Day'] AS day_type,
    field['Round'] AS survey_round,
    field['Direction'] AS direction,
    field['Path'] AS path_type,
    field['Mode'] AS travel_mode,
    try_cast(regexp_extract(field['Count'], '^([+-]?\d+)(\.0+)?$', 1) AS BIGINT) AS count_value
FROM named_fields
