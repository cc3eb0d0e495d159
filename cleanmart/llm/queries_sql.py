"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

LINE_DEDUP = r"""
WITH split AS (
    SELECT row_number() OVER () AS doc_no, doc_id,
           string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
), lines AS MATERIALIZED (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM (SELECT doc_no, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
          FROM split)
), common AS (
    SELECT line_key, true AS dropped
    FROM (SELECT DISTINCT line_key, doc_id FROM lines WHERE line_key <> '')
    GROUP BY line_key HAVING count(*) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL), ''))
           AS kept_sha256
FROM lines LEFT JOIN common USING (line_key)
GROUP BY doc_no, doc_id
"""

SUBSTRING_DEDUP = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS doc_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS parts
    FROM documents
), words AS (
    SELECT doc_no, doc_id, len(parts) AS n, unnest(parts) AS word,
           generate_subscripts(parts, 1) AS place
    FROM split
), windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) AS ahead
    FROM words
), judged AS (
    SELECT *, coalesce(place + 49 <= n AND doc_id > min(doc_id) OVER (PARTITION BY ahead), false)
        AS repeated
    FROM windows
), covered AS (
    SELECT doc_no, place, word, bool_or(repeated) OVER (
        PARTITION BY doc_no ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM split LEFT JOIN covered USING (doc_no)
GROUP BY doc_no, doc_id
"""
