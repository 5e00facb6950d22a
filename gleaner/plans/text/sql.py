"""DuckDB reference SQL for the text queries, written for readability.

Each table is exposed as a view of the same name.
"""

WORDS = r"""
WITH tokens AS (
    SELECT *,
        translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        CASE WHEN contains(lowered, 'romeo') THEN 'romeo'
            WHEN contains(lowered, 'julia') THEN 'julia' END AS credit
    FROM (
        SELECT file_name, line_no, unnest(regexp_extract_all(line, '[^ \t\r\n\f]+')) AS word
        FROM corpus_lines
    )
), counts AS (
    SELECT word, lowered, count(*) AS n FROM tokens GROUP BY ALL
), variants AS (
    SELECT keyword, word, n
    FROM counts JOIN (VALUES ('romeo'), ('julia')) keywords (keyword) ON contains(lowered, keyword)
)"""

TOKENIZE_LINES = f"{WORDS} SELECT file_name, line_no, word FROM tokens"
STORED_WORD_COUNTS = f"{WORDS} SELECT word, n FROM counts"
KEYWORD_VARIANTS = f"{WORDS} SELECT * FROM variants"

KEYWORD_TOTALS = f"""{WORDS}
SELECT keyword, count(*) AS n_variants, sum(n)::BIGINT AS n FROM variants GROUP BY keyword
"""

KEYWORD_COUNTS_PER_FILE = f"""{WORDS}
SELECT file_name, count(word) AS n_tokens,
    count(*) FILTER (credit = 'romeo') AS n_romeo, count(*) FILTER (credit = 'julia') AS n_julia,
    min(line_no) FILTER (credit = 'romeo') AS first_romeo_line,
    min(line_no) FILTER (credit = 'julia') AS first_julia_line
FROM corpus_lines LEFT JOIN tokens USING (file_name, line_no) GROUP BY file_name
"""

WORD_VARIANT_GROUPS = rf"""{WORDS}
SELECT regexp_replace(regexp_replace(lowered, '^[^\pL\pM\pN]+', ''), '[^\pL\pM\pN]+$', '') AS base,
    sum(n)::BIGINT AS n, count(*) AS n_variants, first(word ORDER BY n DESC, word) AS top_variant
FROM counts WHERE base <> '' GROUP BY base
"""

DOCUMENT_WORD_COUNTS = r"""
SELECT lang, word, count(*) AS n
FROM (SELECT lang, unnest(regexp_extract_all(text, '[^ \t\r\n\f]+')) AS word FROM documents)
GROUP BY ALL
"""
