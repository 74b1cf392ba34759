"""DuckDB reference implementations of the corpus queries expressible in SQL, used by tests to verify results."""

from roomnights.llm.quality_rules import STOP_WORDS

EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
    row_number() OVER ranked = 1 AS kept, text_sha256
FROM digests
WINDOW ranked AS (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id NULLS LAST)
"""

_STOP_WORD_LIST = sorted({*STOP_WORDS, *map(str.capitalize, STOP_WORDS)})

QUALITY_RULE_RESULTS_SQL = rf"""
WITH texts AS (
    SELECT row_number() OVER (ORDER BY text) AS text_id, text,
        regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT DISTINCT coalesce(text, '') AS text FROM documents)
), words AS (
    SELECT text_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (in_text ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS next_eight
    FROM words WINDOW in_text AS (PARTITION BY text_id ORDER BY place)
), repeats AS (
    SELECT *, count(*) OVER (PARTITION BY text_id, next_eight) > 1 AS starts_repeat FROM windows
), covered AS (
    SELECT *, bool_or(starts_repeat) OVER (PARTITION BY text_id ORDER BY place ROWS 7 PRECEDING) AS is_repeat
    FROM repeats
), word_counts AS (
    SELECT text_id, sum(length(word)) AS characters, count_if(is_repeat) AS repeated,
        count_if(word IN (SELECT unnest({_STOP_WORD_LIST}))) AS n_stop_words
    FROM covered GROUP BY text_id
), counts AS (
    SELECT text, len(words) AS n_words, coalesce(characters, 0)::BIGINT AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(regexp_extract_all(text, '!')) AS n_exclamations,
        len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeated, 0)::BIGINT AS n_repeat_words, n_stop_words
    FROM texts LEFT JOIN word_counts USING (text_id)
), verdicts AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 20 THEN 'length' END,
        CASE WHEN 100 * n_repeat_words > 30 * n_words THEN 'repetition' END,
        CASE WHEN word_chars NOT BETWEEN 2 * n_words AND 15 * n_words THEN 'word_length' END,
        CASE WHEN 10 * n_symbols > n_words THEN 'symbols' END,
        CASE WHEN 4 * n_exclamations > n_words THEN 'exclamations' END,
        CASE WHEN 50 * n_stop_words < n_words THEN 'stop_words' END,
        CASE WHEN 2 * n_dup_lines > n_lines THEN 'duplicate_lines' END,
        CASE WHEN n_words < 3 * n_lines THEN 'line_length' END
    ) AS broken_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed, broken_rules = '' AS kept, broken_rules
FROM documents JOIN verdicts ON coalesce(documents.text, '') = verdicts.text
"""
