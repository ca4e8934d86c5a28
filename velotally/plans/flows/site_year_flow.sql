-- uses: wave_flows
SELECT *, lag(year) OVER history AS previous_year, lag(flow) OVER history AS previous_flow
FROM (
    SELECT programme, site_id, year, avg(flow) AS flow, count(*) AS n_waves
    FROM wave_flows
    WHERE site_id IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
)
WINDOW history AS (PARTITION BY programme, site_id ORDER BY year)
