-- uses: daily_flows
SELECT * FROM daily_flows
