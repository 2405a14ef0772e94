"""Brute-force DuckDB reference SQL for the corpus queries, using full sorts and all-pairs comparisons."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), referred AS (
    SELECT *, if(payload_bytes >= 100, nullif(min(page_id) OVER alike, page_id), NULL) AS refers_to
    FROM payloads WINDOW alike AS (PARTITION BY payload_digest)
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referred
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asking.vec_id AS query_id, offered.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(asking.v, offered.v)]), 0)::BIGINT AS score
    FROM vectors asking JOIN vectors offered ON asking.vec_id <> offered.vec_id
    WHERE asking.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), words AS (
    SELECT doc_id, len(w) AS n_words, unnest(w) AS word, generate_subscripts(w, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS w FROM lowered)
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word, 1) OVER run, lead(word, 2) OVER run, lead(word, 3) OVER run, lead(word, 4) OVER run
    ) AS shingle
    FROM words WINDOW run AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT src, dst
    FROM (
        SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS other FROM sizes UNION SELECT doc_id, dst FROM reached JOIN links ON other = src
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""
