-- uses: revised_daily_flows, ingest_sites
WITH seasons AS (
    SELECT
        site_id,
        nullif(regexp_extract(lower(wave), 'spring|summer|autumn|winter'), '') AS season,
        count(*) AS votes,
        max(flow) AS latest_flow,
        max(flow) FILTER (starts_with(wave, '2025')) AS flow_last_year,
        max(flow) FILTER (starts_with(wave, '2019')) AS flow_2019,
        max(flow) FILTER (starts_with(wave, '2015')) AS flow_2015
    FROM revised_daily_flows
    WHERE site_id IN (SELECT site_id FROM ingest_sites WHERE area_text IS NOT NULL)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (season, votes),
    round((latest_flow - flow_last_year) / nullif(flow_last_year, 0) * 100, 2) AS pct_change_since_last_year,
    round((latest_flow - flow_2019) / nullif(flow_2019, 0) * 100, 2) AS pct_change_since_2019,
    round((latest_flow - flow_2015) / nullif(flow_2015, 0) * 100, 2) AS pct_change_since_2015
FROM seasons
QUALIFY season = first_value(season) OVER (PARTITION BY site_id ORDER BY votes DESC, season NULLS LAST)
