SELECT * EXCLUDE row_no
FROM site_register
WHERE row_no IN (SELECT min(row_no) FROM site_register WHERE site_id IS NOT NULL GROUP BY site_id)
