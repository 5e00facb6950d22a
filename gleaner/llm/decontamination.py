"""Detect and remove benchmark passages in training documents using only Spark SQL functions.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window
is an n-gram of ``window`` words from a benchmark item, or all words of a shorter item. Window
hashes are broadcast and probed at every word position of every document, so only hits are
shuffled. Each hit is then verified against the window's words.

Texts are not truncated. Null and empty texts have no words and are left unchanged. Rows with null
or duplicate ids each get their own result. Other columns do not affect matching, and empty input
produces empty output.

Benchmark items that are null or have no words match nothing. An item with a null id still flags
words but is omitted from ``item_ids``, and duplicate item ids are listed once.
"""

import math
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.llm.corpus import with_doc_key, replace_text
from gleaner.llm.key_filter import bloom_filter_join
from gleaner.llm.spans import (
    slice_by_span,
    merged,
    span,
    total_length,
    complement_spans,
)
from gleaner.operators.layout import evaluate_once, repartition_if_needed
from gleaner.storage import materialize_as_table

WINDOW = 10
MAX_BROADCAST_WINDOWS = 4_000_000

# All non-alphanumeric ASCII characters, listed individually. Java's regex engine tests single
# characters with one table lookup, but tests ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_PREFIX_WORDS = 3


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` for each document.

    ``spans`` holds the matched ranges as word offsets. ``benchmark`` must have ``item_id`` and
    ``text`` columns. Up to roughly ``broadcast_windows`` hashes are broadcast at a time; a larger
    benchmark is split into shards, each requiring one scan of the documents.
    """
    matches = _find_benchmark_matches(docs, benchmark, window, broadcast_windows)
    word_counts = with_doc_key(docs).select(
        "key", F.regexp_count("text", F.lit(_WORD_PATTERN)).alias("n_words")
    )
    annotated_docs = word_counts.join(matches, "key", "left").withColumn(
        "spans", merged(F.col("spans"), F.col("n_words"))
    )
    return annotated_docs.select(
        "key.doc_id",
        F.col("n_words").cast("long"),
        total_length(F.col("spans")).alias("n_hit"),
        "spans",
        F.sort_array(F.coalesce("item_ids", F.array())).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark window."""
    matches = materialize_as_table(
        _find_benchmark_matches(docs, benchmark, window, broadcast_windows).select(
            "key"
        )
    )
    return bloom_filter_join(with_doc_key(docs), matches, "left_anti").select("row.*")


def redact_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Return all rows of ``docs`` with matched words and their trailing separators removed."""
    matches = materialize_as_table(
        _find_benchmark_matches(docs, benchmark, window, broadcast_windows).drop(
            "item_ids"
        )
    )
    annotated_docs = bloom_filter_join(with_doc_key(docs), matches, "left")
    is_contaminated = F.col("spans").isNotNull()
    words_with_separators = F.regexp_extract_all(
        "text", F.lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0
    )
    annotated_docs = evaluate_once(
        annotated_docs, words=F.when(is_contaminated, words_with_separators)
    )
    clean_segments = F.transform(
        complement_spans(F.col("spans"), F.size("words")),
        lambda gap: slice_by_span(F.col("words"), gap),
    )
    leading_separators = F.regexp_extract("text", f"^[{_SEPARATORS}]*", 0)
    return replace_text(
        annotated_docs,
        is_contaminated,
        F.concat(leading_separators, F.array_join(F.flatten(clean_segments), "")),
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, broadcast_windows: int
) -> DataFrame:
    """Return ``key``, unmerged ``spans`` and ``item_ids`` for documents with verified matches."""
    if window < 1:
        raise ValueError("A window needs at least one word")
    windows = materialize_as_table(_build_benchmark_windows(benchmark, window))
    n_windows, min_length = windows.agg(F.count("*"), F.min(F.size("phrase"))).first()
    prefix_words = min(_PREFIX_WORDS, min_length or window)
    n_shards = max(1, math.ceil(n_windows / broadcast_windows))
    shard = F.pmod(F.xxhash64("phrase"), F.lit(n_shards))

    texts = repartition_if_needed(with_doc_key(docs).select("key", "text"))
    candidates = (
        materialize_as_table(
            _probe_windows(texts, windows.filter(shard == shard_id), prefix_words)
        )
        for shard_id in range(n_shards)
    )
    match_span = span(F.col("start"), F.col("start") + F.size("phrase"))
    return (
        reduce(DataFrame.union, candidates)
        .join(windows, "phrase")
        .groupBy("key")
        .agg(
            F.collect_set(match_span).alias("spans"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select(
        "item_id", _extract_words(F.col("text").cast("string")).alias("words")
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    phrases = F.transform(starts, lambda start: F.slice("words", start, window))
    non_empty_items = items.filter(F.size("words") > 0)
    return non_empty_items.select(
        "item_id", F.explode(phrases).alias("phrase")
    ).distinct()


def _probe_windows(
    texts: DataFrame, windows: DataFrame, prefix_words: int
) -> DataFrame:
    """Return ``key``, ``start`` and ``phrase`` for each n-gram whose hash matches a window's.

    A short prefix is probed first. This rejects most positions cheaply and determines which
    window lengths to hash at the remaining ones.
    """

    def hash_prefix(words_column: str, start: Column) -> Column:
        return F.xxhash64(
            *(F.get(words_column, start + i) for i in range(prefix_words))
        ).alias("head")

    prefix_hashes = windows.select(
        hash_prefix("phrase", F.lit(0)), F.size("phrase").alias("length")
    ).distinct()
    window_hashes = windows.select(F.xxhash64("phrase").alias("hash")).distinct()
    return (
        texts.select("key", _extract_words(F.col("text")).alias("words"))
        # posexplode_outer stops Catalyst from tokenizing each text again for a non-empty check.
        .select("key", "words", F.posexplode_outer("words").alias("start", "word"))
        .select("key", "words", "start", hash_prefix("words", F.col("start")))
        .join(F.broadcast(prefix_hashes), "head")
        .select(
            "key",
            "start",
            F.slice("words", F.col("start") + 1, "length").alias("phrase"),
        )
        .join(
            F.broadcast(window_hashes),
            F.xxhash64("phrase") == F.col("hash"),
            "left_semi",
        )
    )


def _extract_words(text: Column) -> Column:
    lowercased = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)
