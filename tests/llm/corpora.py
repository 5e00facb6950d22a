"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal or output columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "spans",
    "words",
    "start",
    "end",
    "size",
    "digest",
    "found",
    "findings",
    "kept",
    "toxic",
    "quality",
    "offset",
    "rank",
    "wide",
    "group",
    "length",
    "odd.name",
)


def random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_DOCS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (None, random_text(901, 70)),
    (None, None),
    (-4, random_text(902, 70)),
    (-4, random_text(902, 70)),
    (-5, random_text(903, 70)),
    (-5, random_text(904, 70)),
    (-6, "Ünï cödé 😀 \x00 İß\N{BOM} 漢字"),
    (2**62, random_text(905, 60_000)),
]


def make_docs_df(spark: SparkSession, docs: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` pairs, adding columns with conflicting names."""
    df = spark.sparkContext.parallelize(docs, 3).toDF("doc_id long, text string")
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    ).cache()


def collect_ids_and_texts(result: DataFrame) -> list[tuple]:
    """Collect ``(doc_id, text)`` pairs, asserting other ``make_docs_df`` columns are unchanged."""
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    rows = result.collect()
    assert all(row[2:] == CONFLICTING_COLUMN_NAMES for row in rows)
    return [row[:2] for row in rows]
