WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digest
    FROM pages
), originals AS (
    SELECT *, nullif(min(page_id) OVER (PARTITION BY digest), page_id) AS refers_to FROM payloads
)
SELECT page_id, payload_bytes,
       -- Five hexadecimal digits make four in base 32.
       array_to_string(list_transform(range(32), lambda i: substr(
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
           1 + (('0x' || substr(digest, 1 + i // 4 * 5, 5))::BIGINT >> (15 - i % 4 * 5)) % 32, 1
       )), '') AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM originals
