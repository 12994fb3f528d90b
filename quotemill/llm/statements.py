"""DuckDB equivalents of the corpus queries expressible in SQL. These are brute force and intended for small tables."""

QUALITY_RULES_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), words AS (
    SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS phrase
    FROM words WINDOW along AS (PARTITION BY row ORDER BY place)
), repeats AS (
    SELECT *, count(phrase) OVER (PARTITION BY row, phrase) > 1 AS starts_repeat,
        count(*) OVER (PARTITION BY row, word) AS uses
    FROM windows
), covered AS (
    SELECT *, bool_or(starts_repeat) OVER (PARTITION BY row ORDER BY place ROWS 2 PRECEDING) AS in_repeat FROM repeats
), by_word AS (
    SELECT row, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
        coalesce(sum(len(regexp_extract_all(word, '[#*$%&|<>]'))), 0)::BIGINT AS n_symbols,
        count(*) FILTER (in_repeat) AS n_repeat_words,
        count(*) FILTER (regexp_matches(word, '\pL')) AS n_letter_words,
        count(*) FILTER (regexp_matches(word, '\p{Lu}') AND NOT regexp_matches(word, '\p{Ll}')) AS n_upper_words,
        coalesce(max(uses), 0) AS n_top_word
    FROM texts LEFT JOIN covered USING (row) GROUP BY row
), measured AS (
    SELECT doc_id, by_word.*, len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines
    FROM texts JOIN by_word USING (row)
), ledger AS (
    SELECT *, (n_words < 50)::BIGINT
        + 2 * (100 * n_repeat_words > 50 * n_words)::BIGINT
        + 4 * (100 * n_symbols > 10 * n_words)::BIGINT
        + 8 * (100 * n_upper_words > 50 * n_words)::BIGINT
        + 16 * (100 * n_letter_words < 80 * n_words)::BIGINT
        + 32 * (word_chars NOT BETWEEN 3 * n_words AND 12 * n_words)::BIGINT
        + 64 * (100 * n_top_word > 30 * n_words)::BIGINT
        + 128 * (100 * n_dup_lines > 30 * n_lines)::BIGINT
        + 256 * (n_words > 100000)::BIGINT AS failure_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failure_bits % 4 > 0 AS base_failed, failure_bits % 128 = 0 AS kept, failure_bits, 'standard-1' AS policy,
    n_lines, n_letter_words, n_upper_words, n_top_word
FROM ledger
"""

EMBEDDING_GROUPS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.9 END
), reached(vec_id, origin) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT other, origin FROM reached JOIN links USING (vec_id) WHERE origin < other
), components AS (
    SELECT vec_id, min(origin) AS component_id FROM reached GROUP BY vec_id
)
SELECT vec_id, count(other) AS n_links, component_id, vec_id = component_id AS kept
FROM components LEFT JOIN links USING (vec_id) GROUP BY vec_id, component_id
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER along, lead(word, 2) OVER along) AS shingle
    FROM words WINDOW along AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), intersections AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS common FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a.doc_id, other FROM intersections JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other
)
SELECT doc_id, n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""
