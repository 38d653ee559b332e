"""DuckDB equivalents of the SQL-expressible parts of the corpus queries, run on views named after the tables."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS = (
    "regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), "
    r"'[^\x20\x09-\x0D]+')"
)

TEXT_COUNTS = rf"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text, {_WORDS} AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
placed AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
passages AS (
    SELECT row_no, place, string_agg(word, ' ') OVER (PARTITION BY row_no ORDER BY place ROWS 7 PRECEDING) AS passage
    FROM placed QUALIFY place >= 8),
repeated AS (SELECT row_no, place FROM passages QUALIFY count(*) OVER (PARTITION BY row_no, passage) > 1),
covered AS (SELECT row_no, count(DISTINCT place - back) AS n FROM repeated, range(8) AS t(back) GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row_no)
"""

EXACT_COPIES = r"""
WITH plain AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    row_number() OVER (equal ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(text) AS text_sha256
FROM plain WINDOW equal AS (PARTITION BY text)
"""

WORD_FREQUENCY_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out, unnest(list_append({_LOWER_WORDS}, '')) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(seen)::BIGINT AS total, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, total AS train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (total + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""
