-- uses: daily_flows
WITH ballots AS (
    SELECT
        * EXCLUDE (programme, n_rounds),
        nullif(regexp_extract(lower(wave), 'spring|summer|autumn|winter'), '') AS season,
        count(*) OVER (PARTITION BY site_id, season) AS votes
    FROM daily_flows
    WHERE functional_area IS NOT NULL
)
SELECT * EXCLUDE votes
FROM ballots
QUALIFY season = first_value(season) OVER (PARTITION BY site_id ORDER BY votes DESC, season NULLS LAST)
