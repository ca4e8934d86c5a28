-- uses: named_fields
WITH readings AS (
    SELECT
        delivery_id,
        regexp_extract(replace(field['Date'], '0000', ''), '^\d\d?/\d\d?/\d{4}$') AS text,
        try_strptime(text, '%d/%m/%Y') AS by_day,
        try_strptime(text, '%m/%d/%Y') AS by_month
    FROM named_fields
    WHERE contains(field['Date'], '/')
)
SELECT
    delivery_id,
    count(by_day) FILTER (by_month IS NULL) AS n_day_first,
    count(by_month) FILTER (by_day IS NULL) AS n_month_first,
    count(*) FILTER (by_day <> by_month) AS n_ambiguous,
    CASE
        WHEN n_day_first > 0 THEN if(n_month_first > 0, 'mixed', 'day_first')
        ELSE if(n_month_first > 0, 'month_first', 'undecided')
    END AS date_order
FROM readings
GROUP BY delivery_id
