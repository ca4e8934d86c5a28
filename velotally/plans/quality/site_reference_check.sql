-- uses: all_counts, current_sites
SELECT
    site_id,
    'unregistered' AS problem,
    count(*) FILTER (programme = 'strategic') AS strategic_rows,
    count(*) FILTER (programme = 'cycleways') AS cycleway_rows,
    (
        SELECT min(known.site_id)
        FROM current_sites AS known
        WHERE upper(trim(known.site_id, ' ')) = upper(trim(counted.site_id, ' '))
    ) AS suggested_site_id
FROM all_counts AS counted
ANTI JOIN current_sites USING (site_id)
WHERE site_id IS NOT NULL
GROUP BY site_id
UNION ALL
SELECT site_id, 'never_counted', 0, 0, NULL FROM current_sites ANTI JOIN all_counts USING (site_id)
