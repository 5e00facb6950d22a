"""Extracts two disjoint feature views of a document for co-training: content and page.

A view is a feature vector: numeric features followed by hashed bucket counts.

* The *content* view covers the words and their statistics, such as length, case and repetition.
* The *page* view covers what a crawler can compute without tokenizing: the metadata columns, size,
  compression ratio and line layout.
"""

import zlib
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.llm.batches import (
    MEGABYTE,
    Batches,
    to_binary_array,
    flat_bytes,
    bounds_to_run_ids,
    run_bounds,
    sum_runs,
    slice_batches_by_bytes,
)
from gleaner.llm.corpus import KEY_TYPE, with_doc_key
from gleaner.llm.words import TokenizedTexts, split_words
from gleaner.operators.layout import repartition_if_needed

HASH_BUCKETS = {"content": 128, "page": 64}
NUMERIC_FEATURE_COUNTS = {"content": 11, "page": 7}


def extract_features(docs: DataFrame, metadata_cols: Sequence[str]) -> DataFrame:
    """Return each document's ``key``, ``has_words`` and serialized ``content`` and ``page`` views."""

    def featurize_batches(batches: Batches) -> Batches:
        for batch in slice_batches_by_bytes(batches, 2 * MEGABYTE):
            words = split_words(batch["text"])
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "has_words": np.diff(words.bounds) > 0,
                    "content": _serialize_matrix(_extract_content_features(words)),
                    "page": _serialize_matrix(
                        _extract_page_features(batch["text"], batch["metadata"])
                    ),
                }
            )

    hashes = F.array(
        *(F.xxhash64(F.lit(name), F.col("row")[name]) for name in metadata_cols)
    )
    texts = with_doc_key(docs).select(
        "key", "text", hashes.cast("array<long>").alias("metadata")
    )
    schema = f"key {KEY_TYPE}, has_words boolean, content binary, page binary"
    return repartition_if_needed(texts).mapInArrow(featurize_batches, schema)


def to_feature_matrix(batch: pa.RecordBatch, view: str) -> np.ndarray:
    """Deserialize one view from a batch of ``extract_features`` output into a feature matrix."""
    return (
        flat_bytes(batch[view])[0]
        .view("<f4")
        .reshape(-1, NUMERIC_FEATURE_COUNTS[view] + HASH_BUCKETS[view])
    )


def _serialize_matrix(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(
        matrix.astype("<f4").ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _extract_content_features(words: TokenizedTexts) -> np.ndarray:
    doc_idx = bounds_to_run_ids(words.bounds)
    n_words = np.maximum(np.diff(words.bounds), 1)

    def mean_per_doc(vocab_values: pa.Array) -> np.ndarray:
        values = vocab_values.to_numpy(zero_copy_only=False)[words.codes]
        return sum_runs(values, words.bounds) / n_words

    trimmed_vocab = pc.ascii_trim(words.vocabulary, ".,;:'\"()")
    is_adjacent_repeat = np.zeros(len(doc_idx), bool)
    is_adjacent_repeat[1:] = (words.codes[1:] == words.codes[:-1]) & (
        doc_idx[1:] == doc_idx[:-1]
    )
    trigrams, trigram_bounds = words.shingles(3)
    hashes = words.hashes()
    numeric_features = [
        mean_per_doc(pc.utf8_length(words.vocabulary)),
        mean_per_doc(pc.utf8_is_alpha(trimmed_vocab)),
        mean_per_doc(pc.utf8_is_numeric(trimmed_vocab)),
        mean_per_doc(pc.utf8_is_upper(trimmed_vocab)),
        mean_per_doc(pc.utf8_is_title(trimmed_vocab)),
        mean_per_doc(pc.less_equal(pc.utf8_length(trimmed_vocab), 3)),
        mean_per_doc(pc.ends_with(words.vocabulary, ".")),
        mean_per_doc(pc.ends_with(words.vocabulary, "!")),
        sum_runs(is_adjacent_repeat, words.bounds) / n_words,
        _duplicate_fraction(hashes, words.bounds),
        _duplicate_fraction(trigrams, trigram_bounds),
    ]
    counts = _bucket_counts(hashes, words.bounds, HASH_BUCKETS["content"])
    return np.column_stack([*numeric_features, np.sqrt(counts / n_words[:, None])])


def _extract_page_features(texts: pa.Array, metadata: pa.Array) -> np.ndarray:
    data, bounds = flat_bytes(texts)
    n_bytes = np.maximum(np.diff(bounds), 1)
    compressed_sizes = [
        len(zlib.compress(data[start:stop], 1)) for start, stop in pairwise(bounds)
    ]

    lines = pc.split_pattern(texts, "\n")
    line_bounds = lines.offsets.to_numpy()
    n_lines = np.diff(line_bounds)
    line_lengths = pc.binary_length(lines.values).to_numpy()
    ends_with_period = pc.ends_with(pc.ascii_rtrim_whitespace(lines.values), ".")
    numeric_features = [
        n_bytes,
        compressed_sizes / n_bytes,
        n_lines,
        n_bytes / n_lines,
        np.maximum.reduceat(line_lengths, line_bounds[:-1]) / n_bytes,
        sum_runs(
            line_lengths * ends_with_period.to_numpy(zero_copy_only=False), line_bounds
        )
        / n_bytes,
        _duplicate_fraction(
            lines.values.dictionary_encode().indices.to_numpy(), line_bounds
        ),
    ]
    value_bounds = metadata.offsets.to_numpy()
    counts = _bucket_counts(
        metadata.flatten().to_numpy(), value_bounds, HASH_BUCKETS["page"]
    )
    return np.column_stack([*numeric_features, counts])


def _duplicate_fraction(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the fraction of duplicate values in each run, comparing only their low 32 bits."""
    sorted_keys = np.sort(bounds_to_run_ids(bounds) << 32 | values.astype(np.uint32))
    n_distinct = np.bincount(
        sorted_keys[run_bounds(sorted_keys)[:-1]] >> 32, minlength=len(bounds) - 1
    )
    return 1 - n_distinct / np.maximum(np.diff(bounds), 1)


def _bucket_counts(
    hashes: np.ndarray, bounds: np.ndarray, n_buckets: int
) -> np.ndarray:
    flat_idx = bounds_to_run_ids(bounds) * n_buckets + (hashes % n_buckets).astype(
        np.int64
    )
    return np.bincount(flat_idx, minlength=(len(bounds) - 1) * n_buckets).reshape(
        -1, n_buckets
    )
