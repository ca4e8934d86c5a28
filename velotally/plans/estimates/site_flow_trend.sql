-- uses: site_year_flow
SELECT
    programme,
    site_id,
    count(*) AS n_years,
    min(year) AS first_year,
    max(year) AS last_year,
    exp(regr_slope(ln(flow), year)) AS annual_factor,
    exp(regr_intercept(ln(flow), year - final_year)) AS fitted_last_flow
FROM (SELECT *, max(year) OVER (PARTITION BY programme, site_id) AS final_year FROM site_year_flow WHERE flow > 0)
GROUP BY programme, site_id
HAVING n_years >= 3
