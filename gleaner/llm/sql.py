"""Corpus reports in DuckDB SQL, written for readability. Input tables are views with unique ids."""

from string import ascii_lowercase, ascii_uppercase

_SMALLEST_REACHABLE = """reach(id, other) AS (
    SELECT id, id FROM nodes UNION SELECT reach.id, links.b FROM reach JOIN links ON other = links.a
), components AS (
    SELECT id, min(other) AS component_id, id = min(other) AS kept FROM reach GROUP BY id
)"""
_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_WORD = r"'[^\x20\x09-\x0D]+'"

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE nodes AS (
    SELECT vec_id AS id, label, embedding::DOUBLE[] AS v FROM embeddings
), links AS (
    SELECT a.id AS a, b.id AS b FROM nodes a JOIN nodes b USING (label)
    WHERE a.id <> b.id AND list_cosine_similarity(a.v, b.v) >= 0.98
), {_SMALLEST_REACHABLE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id, kept
FROM components
"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE nodes AS (
    SELECT doc_id AS id, list_distinct([
        array_to_string(words[i:i + 2], ' ')
        FOR i IN generate_series(1, greatest(len(words) - 2, least(len(words), 1)))
    ]) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWERED}, {_WORD}) AS words FROM documents)
), holders AS (
    SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes
), links AS (
    SELECT a.id AS a, b.id AS b FROM holders a JOIN holders b USING (shingle)
    GROUP BY a.id, b.id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), {_SMALLEST_REACHABLE}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, kept
FROM nodes JOIN components USING (id)
"""

REPEATED_WORD_RUNS = f"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD}) AS words FROM documents
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead = 35 AS is_full
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), verdicts AS (
    SELECT doc_id, place, word,
        bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM (SELECT *, is_full AND count(*) OVER (PARTITION BY phrase) > 1 AS repeats FROM windows)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM docs LEFT JOIN verdicts USING (doc_id) GROUP BY doc_id
"""

_PLAIN_WORDS = (
    rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words"
)

BENCHMARK_OVERLAP = f"""
WITH docs AS (
    SELECT doc_id, {_PLAIN_WORDS} FROM documents
), windows AS (
    SELECT item_id,
        unnest([words[i:i + 9] FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS phrase
    FROM (SELECT item_id, {_PLAIN_WORDS} FROM benchmark) WHERE len(words) > 0
), runs AS (
    SELECT doc_id, generate_subscripts(words, 1) AS start,
        unnest([words[i:i + n - 1] FOR i IN generate_series(1, len(words))]) AS phrase
    FROM docs, (SELECT DISTINCT len(phrase) AS n FROM windows)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + len(phrase))) AS place
    FROM runs JOIN windows USING (phrase)
)
SELECT doc_id, len(any_value(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""
