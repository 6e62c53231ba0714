"""Reference SQL, in DuckDB's dialect, for the jobs that have an exact result.

The queries favour readability over speed. The tests compare each job's output against them.
"""

REPEATED_BYTES_SQL = """
WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(digits) // 2 AS n_bytes
    FROM documents
), bytes AS (
    SELECT doc_id, n_bytes, unnest(range(n_bytes)) AS place,
        unnest(regexp_extract_all(digits, '..')) AS byte,
        unnest([md5(encode(digits)[2 * i + 1 : 2 * i + 400]) FOR i IN range(n_bytes)]) AS ahead
    FROM texts
), starts AS (
    SELECT *, place + 200 <= n_bytes AND count(*) OVER (PARTITION BY ahead) > 1 AS repeats
    FROM bytes
), covered AS (
    SELECT *, bool_or(repeats) OVER (in_text ROWS 199 PRECEDING) AS removed,
        bool_or(repeats) OVER (in_text ROWS BETWEEN 200 PRECEDING AND 1 PRECEDING) AS goes_on
    FROM starts
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, texts.n_bytes,
    count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (removed AND goes_on IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
        AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id, texts.n_bytes
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word,
        unnest([words[i + 1 : i + 13] FOR i IN range(len(words))]) AS ahead
    FROM texts
), starts AS (
    SELECT *, len(ahead) = 13 AND min(doc_id) OVER (PARTITION BY ahead) < doc_id AS repeats
    FROM places
), covered AS (
    SELECT *,
        bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
