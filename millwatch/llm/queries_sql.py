"""DuckDB equivalents of the text jobs whose full output can be expressed in plain SQL."""

EXACT_DUPLICATES = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body FROM documents
)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY body) AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size,
       row_number() OVER (PARTITION BY body ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(body) AS text_sha256
FROM normalised
"""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
ranked AS (
    SELECT *,
           max(page_id) OVER (PARTITION BY payload) AS response_id,
           row_number() OVER (PARTITION BY payload ORDER BY page_id DESC NULLS LAST) > 1
               AND strlen(payload) >= 1000 AS is_revisit
    FROM payloads
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       sha1(payload) AS payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN response_id END AS refers_to
FROM ranked
"""
