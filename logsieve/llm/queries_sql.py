"""DuckDB equivalents of the :mod:`logsieve.llm.queries` that can be expressed exactly in SQL."""

EXACT_DUPLICATES = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       row_number() OVER (same ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT node, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM worded
), shingles AS (
    SELECT DISTINCT node, string_agg(word, ' ') OVER next_five AS shingle
    FROM placed
    WINDOW next_five AS (PARTITION BY node ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 0 OR place + 5 <= n_words
), members AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY node) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT one.node AS one, other.node AS other
    FROM members one JOIN members other USING (shingle)
    GROUP BY one.node, other.node, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reached(node, doc_id) AS (
    SELECT node, doc_id FROM worded
    UNION
    SELECT links.other, reached.doc_id FROM reached JOIN links ON links.one = reached.node
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM worded
JOIN (SELECT node, min(doc_id) AS component_id FROM reached GROUP BY node) USING (node)
LEFT JOIN (SELECT DISTINCT node, size FROM members) USING (node)
LEFT JOIN (SELECT one AS node, count(*) - 1 AS n_links FROM links GROUP BY one) USING (node)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
), decided AS (
    SELECT *, strlen(payload) >= 1000 AND page_id IS DISTINCT FROM original AS is_revisit
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN original END AS refers_to
FROM decided
"""
