-- uses: current_sites
-- A walk stops where it would revisit an id; if it could have gone on from there, it is in a loop.
WITH RECURSIVE steps AS (
    SELECT site_id AS reached, old_site_id FROM current_sites WHERE old_site_id <> site_id
), walks AS (
    SELECT site_id, site_id AS reached, [site_id] AS visited FROM current_sites
    UNION ALL
    SELECT site_id, old_site_id, list_append(visited, old_site_id)
    FROM walks
    JOIN steps USING (reached)
    WHERE NOT list_contains(visited, old_site_id)
), ends AS (
    SELECT * FROM walks ANTI JOIN steps USING (reached)
)
SELECT site_id, reached AS origin_id, len(visited) - 1 AS n_steps, reached IS NULL AS in_loop
FROM current_sites
LEFT JOIN ends USING (site_id)
