WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS line_no FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), owners AS (
    SELECT line_key, max(doc_id) AS owner_id FROM keyed WHERE length(line_key) >= 20
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (owner_id <> doc_id) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no)
                       FILTER (coalesce(owner_id, doc_id) = doc_id), '')) AS kept_sha256
FROM keyed LEFT JOIN owners USING (line_key)
GROUP BY doc_id
