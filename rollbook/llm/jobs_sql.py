"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

PAGE_RECORDS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 100 AND page_id > first_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM payloads
"""

EXACT_DUPLICATE_GROUPS = r"""
WITH compared AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS text
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY text ORDER BY chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text) AS group_size, doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM compared
"""
