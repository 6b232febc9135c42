"""DuckDB reference queries that tests compare against the corpus results expressible in SQL."""

ARCHIVED_PAYLOADS = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
ranked AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload) AS original,
           strlen(payload) >= 1000 AND page_id < original AS revisits
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       IF(revisits, 'revisit', 'response') AS record_type, IF(revisits, original, NULL) AS refers_to
FROM ranked
"""
