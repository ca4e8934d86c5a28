-- uses: daily_flows
SELECT * EXCLUDE (programme, n_rounds) FROM daily_flows WHERE programme = 'cycleways'
