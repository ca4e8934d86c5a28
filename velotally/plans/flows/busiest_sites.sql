-- uses: wave_flows
SELECT
    programme,
    wave,
    row_number() OVER (PARTITION BY programme, wave ORDER BY round(flow, 6) DESC, site_id) AS site_rank,
    site_id,
    borough,
    functional_area,
    flow
FROM wave_flows
WHERE site_id IS NOT NULL AND wave IS NOT NULL
QUALIFY site_rank <= 10
