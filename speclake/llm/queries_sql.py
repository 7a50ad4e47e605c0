"""DuckDB SQL equivalents of the corpus queries that have exact results, run over views named after the tables."""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
stored AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000 THEN max(page_id) OVER (PARTITION BY payload) ELSE page_id END AS holder
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN holder = page_id THEN 'response' ELSE 'revisit' END AS record_type, nullif(holder, page_id) AS refers_to
FROM stored
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT doc_id, len(words) AS total, unnest(words) AS word, unnest(range(len(words))) AS place FROM words),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ')
        OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(total - 4, 0)),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared FROM shingles x JOIN shingles y USING (shingle)
        GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n_shingles + y.n_shingles - shared)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
