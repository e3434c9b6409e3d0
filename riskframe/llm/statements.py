"""DuckDB SQL reference implementations of two corpus jobs, used to verify results in tests."""

QUALITY_RULE_VERDICTS = r"""
WITH texts AS (
    SELECT row_number() OVER () AS n, doc_id, source, coalesce(text, '') AS text, count(*) AS copies
    FROM documents
    GROUP BY doc_id, source, coalesce(text, '')
),
worded AS (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM texts),
placed AS (SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
windows AS (
    SELECT n, place, list(word) OVER (
        PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM placed
),
repeats AS (
    SELECT n, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY n, run) > 1),
        range(8) steps(step)
    GROUP BY n
),
lines AS (
    SELECT *, lower(regexp_replace(
        regexp_replace(line, '[\x09-\x0D\pZ\pP]+', '', 'g'), '\p{Nd}+', '0', 'g')) AS plain
    FROM (SELECT n, source, unnest(string_split(text, chr(10))) AS line FROM texts)
),
counted AS (
    SELECT *, count(DISTINCT n) OVER (PARTITION BY source, plain)
        > greatest(5, 0.005::DOUBLE * count(DISTINCT n) OVER (PARTITION BY source))
        AND plain <> '' AS frequent,
        regexp_matches(line, '[^\x20\x09-\x0D]') AS has_word
    FROM lines
),
by_lines AS (
    SELECT n, count(*) FILTER (has_word) - count(DISTINCT line) FILTER (has_word) AS n_dup_lines,
        count(*) FILTER (frequent) AS n_removed_lines,
        sum(if(frequent, 0, length(plain))) AS chars_left, sum(length(plain)) AS chars
    FROM counted
    GROUP BY n
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, n_dup_lines,
    coalesce(n_repeat_words, 0) AS n_repeat_words,
    n_words < 20 OR 100 * coalesce(n_repeat_words, 0) > 30 * n_words AS base_failed,
    NOT base_failed AND chars_left > 0 AND 2 * chars_left >= chars AS kept, n_removed_lines
FROM worded JOIN by_lines USING (n) LEFT JOIN repeats USING (n), range(copies)
"""

REPEATED_PASSAGES = """
WITH texts AS (
    SELECT row_number() OVER () AS n, doc_id, hex(encode(coalesce(text, ''))) AS digits
    FROM documents
),
bytes AS (
    SELECT n, doc_id, unnest(pairs) AS byte, generate_subscripts(pairs, 1) AS place
    FROM (SELECT *, regexp_extract_all(digits, '..') AS pairs FROM texts)
),
windows AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS run
    FROM bytes
),
judged AS (
    SELECT *, length(run) = 100 AND doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY run)
        AS is_repeat
    FROM windows
),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY n ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged
),
edged AS (
    SELECT n, byte, place, gone,
        gone AND NOT lag(gone, 1, false) OVER (PARTITION BY n ORDER BY place) AS opens
    FROM covered
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (gone) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), '')))
        AS kept_sha256
FROM texts LEFT JOIN edged USING (n)
GROUP BY n, doc_id
"""
