-- uses: controlled_years
WITH usual AS (
    SELECT site_id, sum(flow) / sum(level) AS ratio
    FROM controlled_years
    WHERE year < opening_year
    GROUP BY site_id
    HAVING sum(level) <> 0
)
SELECT
    year - opening_year AS years_since_opening,
    count(*) AS n_sites,
    sum(flow) AS flow,
    sum(level * ratio) AS expected_flow,
    sum(controlled_years.flow) / nullif(expected_flow, 0) AS effect_ratio
FROM controlled_years
JOIN usual USING (site_id)
GROUP BY years_since_opening
