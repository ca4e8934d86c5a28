-- Patterns stand in for an XML parser: a page counts if its root element opens and closes.
WITH keys AS (
    SELECT unnest(regexp_extract_all(xml_text, '<Key>([^<]*)</Key>', 1)) AS text
    FROM bucket_listings
    WHERE regexp_full_match(xml_text, '(?s)(<\?xml[^>]*>)?\s*<ListBucketResult[ >].*</ListBucketResult>\s*')
)
SELECT DISTINCT
    text
        .replace('&lt;', '<')
        .replace('&gt;', '>')
        .replace('&quot;', '"')
        .replace('&apos;', '''')
        .replace('&#39;', '''')
        .replace('&amp;', '&') AS file_key
FROM keys
