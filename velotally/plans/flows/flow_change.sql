-- uses: combined_flow
SELECT
    site_id,
    max(avg_weekday_daily_flow) AS latest_flow,
    max(avg_weekday_daily_flow) FILTER (year = 2024) AS flow_last_year,
    max(avg_weekday_daily_flow) FILTER (year = 2019) AS flow_2019,
    max(avg_weekday_daily_flow) FILTER (year = 2015) AS flow_2015,
    round((latest_flow - flow_last_year) / nullif(flow_last_year, 0) * 100, 2) AS pct_change_since_last_year,
    round((latest_flow - flow_2019) / nullif(flow_2019, 0) * 100, 2) AS pct_change_since_2019,
    round((latest_flow - flow_2015) / nullif(flow_2015, 0) * 100, 2) AS pct_change_since_2015
FROM combined_flow
GROUP BY site_id
