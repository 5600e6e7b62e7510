"""DuckDB reference queries for validating the parts of corpus results that SQL can express."""

ARCHIVED_PAYLOADS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), stored AS (
    SELECT *, CASE WHEN payload_bytes >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM stored
"""

# Expects the `documents` table with an additional `held_out` column.
UNIGRAM_SCORES = r"""
WITH tokens AS (
    SELECT row_id, doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS token
    FROM (SELECT *, row_number() OVER () AS row_id FROM documents)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row_id, doc_id, held_out, n
"""
