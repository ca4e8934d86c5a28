-- uses: legacy_record_repair, repair_count_records
WITH old AS (
    SELECT delivery_id, record FROM legacy_record_repair
), new AS (
    SELECT delivery_id, record FROM repair_count_records WHERE status <> 'rejected'
), kinds AS (
    SELECT delivery_id, 'old' AS kind FROM old
    UNION ALL SELECT delivery_id, 'new' FROM new
    UNION ALL SELECT delivery_id, 'lost' FROM (FROM new EXCEPT ALL FROM old)
    UNION ALL SELECT delivery_id, 'wrong' FROM (FROM old EXCEPT ALL FROM new)
)
SELECT
    delivery_id,
    file_key,
    count(*) FILTER (kind = 'old') AS legacy_records,
    count(*) FILTER (kind = 'new') AS repaired_records,
    count(*) FILTER (kind = 'lost') AS lost_records,
    count(*) FILTER (kind = 'wrong') AS wrong_records,
    lost_records / nullif(repaired_records, 0) AS lost_share
FROM count_files
LEFT JOIN kinds USING (delivery_id)
GROUP BY delivery_id, file_key
