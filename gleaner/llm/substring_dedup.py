"""Removes duplicate word sequences using relative Lempel-Ziv parsing.

The corpus serves as its own reference (Kuruppu, Puglisi and Zobel, SPIRE 2010). It is partitioned
by content into reference blocks, so a document segment can have a long factor in only one block;
see ``stretches``. Each block is indexed by a suffix array, and its segments are factorized greedily
against it, excluding self-matches. Factors at least one window long are duplicate spans. A greedy
parse can split a repeated window across two factors, so windows that cross a factor boundary are
also checked. The result is exact.

Null texts are treated as empty, and no words are removed from texts shorter than a window. Each row
is a separate document regardless of its id, so duplicate rows match each other and the text is
removed from all of them. Other columns are ignored. Empty input produces empty output.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.llm.batches import Batches, concat_ranges, rebatch_by_key
from gleaner.llm.corpus import with_doc_key
from gleaner.llm.spans import slice_by_span, merged, complement_spans
from gleaner.llm.stretches import (
    MAX_SEGMENTS_PER_ANCHOR,
    MATCH_SCHEMA,
    TextUnit,
    find_repeated_spans,
    row_indices_with_duplicates,
)
from gleaner.llm.words import TokenizedTexts, split_words
from gleaner.operators.layout import evaluate_once

WINDOW = 35

_BLOCK_SEGMENTS = 2_000


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return words.hashes(), words.bounds


WORD_UNIT = TextUnit(
    symbols=_hash_words,
    sequence=lambda text: F.regexp_extract_all(text, F.lit(r"\S+"), 0),
    cut=lambda words, span: F.array_join(slice_by_span(words, span), " "),
)


def remove_repeated_words(
    docs: DataFrame, window: int = WINDOW, crowd: int = MAX_SEGMENTS_PER_ANCHOR
) -> DataFrame:
    """Remove all occurrences of any sequence of ``window`` words that appears more than once.

    Words are split on ASCII whitespace and compared without normalization. Returns one row per
    document with ``doc_id``, ``n_words``, the removed ``spans`` as word offsets, and ``text``, the
    remaining words joined by single spaces. ``crowd`` only limits the work per task.
    """

    def find_matches(segments: DataFrame, _: int) -> DataFrame:
        def parse_blocks(batches: Batches) -> Batches:
            for block in rebatch_by_key(batches, "anchor", _BLOCK_SEGMENTS):
                yield _find_duplicate_spans(block, window)

        by_anchor = segments.repartition("anchor").sortWithinPartitions("anchor")
        return by_anchor.mapInArrow(parse_blocks, MATCH_SCHEMA)

    spans = find_repeated_spans(docs, WORD_UNIT, window, find_matches, crowd)
    docs_with_spans = with_doc_key(docs).join(spans, "key", "left")
    words, n_words = F.col("words"), F.size("words")
    remaining_parts = F.transform(
        complement_spans(F.col("spans"), n_words), lambda gap: WORD_UNIT.cut(words, gap)
    )
    return evaluate_once(
        docs_with_spans, words=WORD_UNIT.sequence(F.col("text"))
    ).select(
        "doc_id",
        n_words.cast("long").alias("n_words"),
        merged(F.col("spans"), n_words).alias("spans"),
        F.array_join(remaining_parts, " ").alias("text"),
    )


class _ReferenceBlock:
    """A suffix array over concatenated texts, each terminated by a unique sentinel."""

    def __init__(self, words: TokenizedTexts):
        lengths = np.diff(words.bounds)
        sentinels = len(words.vocabulary) + np.arange(len(lengths))
        symbols = np.insert(words.codes, words.bounds[1:], sentinels)
        self.starts = words.bounds[:-1] + np.arange(len(lengths))
        self.ends = self.starts + lengths
        self._order, self._rank = _build_suffix_array(symbols)
        max_length = lengths.max() + 1
        self._suffixes = sliding_window_view(
            np.pad(symbols, (0, max_length)), max_length
        )

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length of the longest match at each position, excluding self-matches."""
        suffixes = self._suffixes[positions]
        match_length = np.zeros_like(positions)
        for direction in (-1, 1):
            neighbour = self._order.take(self._rank[positions] + direction, mode="wrap")
            match_length = np.maximum(
                match_length, (suffixes != self._suffixes[neighbour]).argmax(axis=1)
            )
        return match_length


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its ranks by prefix doubling. The last symbol must be unique."""
    rank, prefix_length = symbols.astype(np.int64), 1
    while True:
        keys = rank * len(symbols)
        keys[:-prefix_length] += rank[prefix_length:]
        order = np.argsort(keys)
        keys = keys[order]
        rank[order] = np.cumsum(np.diff(keys, prepend=keys[0]) != 0)
        if rank[order[-1]] == len(symbols) - 1:
            return order, rank
        prefix_length *= 2


def _factorize_greedily(
    block: _ReferenceBlock, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Factorize the first ``n_texts`` into ordered starts and lengths. Literals have length 0."""
    cursor = block.starts[:n_texts]
    end = block.ends[:n_texts]
    factors = []
    while len(cursor):
        length = block.longest_match(cursor)
        factors.append([cursor, length])
        cursor = cursor + np.maximum(length, 1)
        cursor, end = cursor[cursor < end], end[cursor < end]
    start, length = np.concatenate(factors, axis=1)
    order = np.argsort(start)
    return start[order], length[order]


def _find_duplicate_spans(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    block = _ReferenceBlock(
        split_words(segments["text"].take(row_indices_with_duplicates(segments)))
    )
    start, length = _factorize_greedily(block, len(segments))

    # Factors are maximal, so a duplicate that starts in one factor cannot extend past the next.
    first = np.maximum(start[:-1] + 1, start[1:] - window + 1)
    last = np.minimum(start[1:] - 1, start[1:] + length[1:] - window)
    crossing_starts = concat_ranges(first, np.maximum(last - first + 1, 0))
    start = np.concatenate([start, crossing_starts])
    length = np.concatenate([length, block.longest_match(crossing_starts)])

    is_long_match = length >= window
    start, end = np.sort(start[is_long_match]), np.sort((start + length)[is_long_match])
    is_span_start = np.ones(len(start), bool)
    is_span_start[1:] = start[1:] > end[:-1]
    start = start[is_span_start]
    end = end[np.roll(is_span_start, -1)]
    row = np.searchsorted(block.starts, start, side="right") - 1
    return pa.record_batch(
        {
            "anchor": segments["anchor"].take(row),
            "digest": segments["digest"].take(row),
            "start": start - block.starts[row],
            "end": end - block.starts[row],
        }
    )
