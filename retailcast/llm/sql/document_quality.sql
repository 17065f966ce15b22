WITH docs AS (
    SELECT doc_id, [source] AS host, md5(text) AS version, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), tokens AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs
), triples AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS triple
    FROM tokens WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM triples WHERE triple IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, host, version,
           regexp_extract_all(lower(regexp_replace(line, '[0-9]+', '0', 'g')),
                              '[^\x20\x09-\x0D]+') AS line_key
    FROM (SELECT doc_id, host, version, unnest(lines) AS line FROM docs)
), hosts AS (
    SELECT host, count(DISTINCT version) AS host_size FROM lines GROUP BY host
), frequencies AS (
    SELECT host, line_key, count(DISTINCT version) AS n FROM lines GROUP BY host, line_key
), losses AS (
    SELECT doc_id, count(*) AS lost_lines, sum(len(line_key))::BIGINT AS lost_words
    FROM lines JOIN frequencies USING (host, line_key) JOIN hosts USING (host)
    WHERE n > 25 OR (n >= 5 AND n > host_size * 0.1::DOUBLE)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_covered, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           coalesce(lost_lines, 0) AS n_removed_lines, coalesce(lost_words, 0) AS n_removed_words,
           100 * n_removed_words > 70 * n_words AS depleted
    FROM docs LEFT JOIN covered USING (doc_id) LEFT JOIN losses USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT (base_failed OR depleted) AS kept, n_removed_lines, n_removed_words, depleted
FROM measured
