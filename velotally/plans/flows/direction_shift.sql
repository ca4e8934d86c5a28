-- uses: combined_flow
WITH shares AS (
    SELECT
        site_id,
        year,
        direction,
        avg(avg_weekday_daily_flow) AS flow,
        flow / nullif(sum(flow) OVER (PARTITION BY site_id, year), 0) AS share
    FROM combined_flow
    WHERE year IS NOT NULL AND direction IS NOT NULL
    GROUP BY site_id, year, direction
)
SELECT shares.*, base.share AS base_share, shares.share - base.share AS share_change
FROM shares
LEFT JOIN shares AS base ON base.site_id = shares.site_id AND base.direction = shares.direction AND base.year = 2019
