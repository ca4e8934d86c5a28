-- uses: daily_flows, revised_daily_flows
WITH versions AS (
    SELECT programme, site_id, wave, direction, avg_weekday_daily_flow AS earlier FROM daily_flows
    UNION ALL BY NAME
    SELECT programme, site_id, wave, direction, flow AS later FROM revised_daily_flows
), pairs AS (
    SELECT site_id, wave, direction, max(earlier) AS old_flow, max(later) AS new_flow
    FROM versions
    WHERE programme = 'strategic'
    GROUP BY ALL
)
SELECT
    site_id,
    wave,
    direction,
    CASE WHEN old_flow IS NULL THEN 'insert' WHEN new_flow IS NULL THEN 'delete' ELSE 'update' END AS action,
    old_flow,
    new_flow
FROM pairs
WHERE coalesce(abs(new_flow - old_flow) > 1e-9, true)
