WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([words[start:start + 4] FOR start IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS n_common
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    WHERE one.doc_id <> other.doc_id
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM common JOIN sizes AS one ON one.doc_id = a JOIN sizes AS other ON other.doc_id = b
    WHERE 100 * n_common >= 80 * (one.n_shingles + other.n_shingles - n_common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
