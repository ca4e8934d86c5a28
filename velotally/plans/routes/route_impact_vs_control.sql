-- uses: controlled_years
SELECT
    site_id,
    functional_area,
    opening_year,
    avg(flow) FILTER (year > opening_year) / nullif(avg(flow) FILTER (year < opening_year), 0) AS site_ratio,
    avg(level) FILTER (year > opening_year) / nullif(avg(level) FILTER (year < opening_year), 0) AS control_ratio,
    site_ratio / nullif(control_ratio, 0) AS effect_ratio
FROM controlled_years
GROUP BY site_id, functional_area, opening_year
HAVING min(year) < opening_year AND max(year) > opening_year
