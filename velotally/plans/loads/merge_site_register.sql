-- uses: current_sites, ingest_sites
WITH edition AS (
    SELECT * FROM ingest_sites WHERE site_id IS NOT NULL
), changed AS (
    SELECT * FROM edition EXCEPT SELECT * FROM current_sites
)
SELECT *, 'inserted' AS action FROM edition ANTI JOIN current_sites USING (site_id)
UNION ALL
SELECT *, 'updated' FROM changed SEMI JOIN current_sites USING (site_id)
UNION ALL
SELECT *, 'unchanged' FROM edition ANTI JOIN changed USING (site_id)
UNION ALL
SELECT *, 'retained' FROM current_sites ANTI JOIN edition USING (site_id)
