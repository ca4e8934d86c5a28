-- uses: daily_flows
SELECT programme, site_id, wave, year, functional_area, road_type, borough, sum(avg_weekday_daily_flow) AS flow
FROM daily_flows
GROUP BY ALL
