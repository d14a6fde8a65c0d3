"""Naive DuckDB reference queries over a `documents` view, equivalent to the corpus jobs.

They compare unhashed words and every pair of overlapping texts, which verifies that the operators'
hashing and pruning do not affect the results. They are intended for small corpora.
"""

QUALITY_CHECK_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT row_id, place, list(word) OVER eight AS spelled
    FROM (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW eight AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), repeated AS (
    SELECT row_id, place FROM windows WHERE len(spelled) = 8
    QUALIFY count(*) OVER (PARTITION BY row_id, spelled) > 1
), covered AS (
    SELECT row_id, count(DISTINCT place) AS repeat_words
    FROM (SELECT row_id, unnest(range(place, place + 8)) AS place FROM repeated)
    GROUP BY row_id
), measured AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(body, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
           length(regexp_replace(body, '[^\p{L}\p{M}]+', '', 'g')) AS n_letters,
           length(regexp_replace(body, '\P{Lu}+', '', 'g')) AS n_capitals,
           len(lines) AS n_lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeat_words, 0) AS n_repeat_words
    FROM texts LEFT JOIN covered USING (row_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed
           AND 100 * n_symbols <= 10 * n_words
           AND 100 * n_dup_lines <= 50 * n_lines
           AND 100 * n_capitals <= 40 * word_chars
           AND 100 * n_letters >= 50 * word_chars
           AND word_chars BETWEEN 2 * n_words AND 20 * n_words AS kept
FROM measured
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
           regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_id, array_to_string(list(word) OVER five, ' ') AS shingle
    FROM (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW five AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER five = 5
), sizes AS (
    SELECT row_id, count(*) AS size FROM shingles GROUP BY row_id
), shared AS (
    SELECT a.row_id AS one, b.row_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes a ON a.row_id = one JOIN sizes b ON b.row_id = other
    WHERE 100 * common >= 85 * (a.size + b.size - common)
), reached(row_id, reached_id) AS (
    SELECT row_id, doc_id FROM texts
    UNION
    SELECT other, reached_id FROM reached JOIN links ON one = row_id
), components AS (
    SELECT row_id, min(reached_id) AS component_id FROM reached GROUP BY row_id
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id,
       doc_id IS NOT DISTINCT FROM component_id AS kept
FROM texts JOIN components USING (row_id) LEFT JOIN sizes USING (row_id)
"""
