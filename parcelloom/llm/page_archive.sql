WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), grouped AS (
    SELECT *, strlen(payload) >= 1000 AND page_id < max(page_id) OVER same AS revisit,
           max(page_id) OVER same AS response
    FROM payloads
    WINDOW same AS (PARTITION BY payload)
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisit THEN response END AS refers_to
FROM grouped
