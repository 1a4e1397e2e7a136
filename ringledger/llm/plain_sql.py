"""Brute-force DuckDB SQL reference implementations of the exact corpus queries."""

DOCUMENT_QUALITY_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(source, '') AS host, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS run
    FROM docs
), repeated_windows AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n
    FROM repeated_windows, range(5) AS steps(step) GROUP BY doc_id
), lines AS (
    SELECT doc_id, host, md5(body) AS content, line,
        len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
        regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[^\x20\x09-\x0D]+')
            AS plain
    FROM (SELECT doc_id, host, body, unnest(string_split(body, chr(10))) AS line FROM docs)
    WHERE line_words > 0
), counted AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY host, plain) AS texts,
        (texts > 3 AND 100 * texts > count(DISTINCT content) OVER (PARTITION BY host))
            OR texts > 100 AS removed
    FROM lines
), per_document AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates,
        count(*) FILTER (removed) AS lost_lines, sum(line_words) FILTER (removed) AS lost_words
    FROM counted GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    coalesce(duplicates, 0) AS n_dup_lines,
    coalesce(repeats.n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND n_words - coalesce(lost_words, 0) >= greatest(10, n_words / 2) AS kept,
    coalesce(lost_lines, 0) AS n_removed_lines,
    coalesce(lost_words, 0)::BIGINT AS n_removed_words
FROM docs LEFT JOIN repeats USING (doc_id) LEFT JOIN per_document USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    ) AS run
    FROM docs WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(run) AS n FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (run) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.n + y.n - common)
), reach AS (
    SELECT doc_id, doc_id AS other FROM docs
    UNION
    SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), originals AS (
    SELECT *, if(payload_bytes >= 100,
        nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM originals
"""
