"""Brute-force DuckDB SQL reference queries that define the expected output of selected corpus jobs."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 50 = 0) q JOIN vectors c ON c.vec_id <> q.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), judged AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id,
           payload_bytes >= 100 AND page_id IS DISTINCT FROM first_id AS is_revisit
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, first_id, NULL) AS refers_to
FROM judged
"""

EXACT_DUPLICATES = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER best = 1 AS kept, text_sha256
FROM digests
WINDOW best AS (PARTITION BY text_sha256 ORDER BY characters DESC, doc_id NULLS LAST)
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT node, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w,
                                    lead(word, 4) OVER w) AS shingle
    FROM (SELECT node, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW w AS (PARTITION BY node ORDER BY place)
    QUALIFY place = 1 OR lead(word, 4) OVER w IS NOT NULL
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY node) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.node AS a, b.node AS b
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.node <> b.node
    GROUP BY a.node, b.node, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT node, doc_id AS reached_id FROM texts
    UNION
    SELECT b, reached_id FROM reached JOIN links ON a = node
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.node = t.node) AS n_shingles,
       (SELECT min(reached_id) FROM reached r WHERE r.node = t.node) AS component_id
FROM texts t
"""
