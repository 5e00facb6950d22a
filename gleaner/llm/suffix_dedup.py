"""Removes duplicate byte sequences using a tiered index of suffix arrays.

Suffixes are sampled and sharded by content, so both sides of every long match land in the same
shard; see ``stretches``. Each task streams its shard. It builds a suffix array for each batch,
scans it for long matches within the batch, and merge-scans it against each existing level. The
array then becomes a new level, and levels of equal size are merged (the logarithmic method; Bentley
and Saxe, 1980). The arrays are sparse, so matches are also extended to the left of their suffixes.
The result is exact.

Null texts are treated as empty, and no bytes are removed from texts shorter than a window. Each row
is a separate document regardless of its id, so duplicate rows match each other and the text is
removed from all of them. Other columns are ignored. Empty input produces empty output.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.llm.batches import (
    Batches,
    flat_bytes,
    bounds_to_run_ids,
    concat_ranges,
    run_bounds,
)
from gleaner.llm.corpus import with_doc_key
from gleaner.llm.spans import bytes_in, merged, complement_spans
from gleaner.llm.stretches import (
    MAX_SEGMENTS_PER_ANCHOR,
    MATCH_SCHEMA,
    TextUnit,
    min_anchor_length,
    find_repeated_spans,
    row_indices_with_duplicates,
)
from gleaner.operators.layout import evaluate_once

WINDOW = 400
SHARD_BYTES = 32 << 20

_BATCH_ROWS = 2_048

BYTE_UNIT = TextUnit(
    symbols=flat_bytes, sequence=lambda text: text.cast("binary"), cut=bytes_in
)


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = WINDOW,
    crowd: int = MAX_SEGMENTS_PER_ANCHOR,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove all occurrences of any sequence of ``window`` UTF-8 bytes that appears more than once.

    Returns one row per document with ``doc_id``, ``n_bytes``, the removed ``spans`` and the
    ``remaining`` bytes, which may contain partial characters. ``crowd`` and ``shard_bytes`` only
    limit the work per task.
    """

    def find_matches(segments: DataFrame, max_segments: int) -> DataFrame:
        shuffle_partitions = int(
            docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_shards = max(
            shuffle_partitions, math.ceil(max_segments * 2 * window / shard_bytes)
        )
        return segments.repartition(n_shards, "anchor").mapInArrow(
            lambda batches: _find_shard_matches(batches, window), MATCH_SCHEMA
        )

    spans = find_repeated_spans(docs, BYTE_UNIT, window, find_matches, crowd)
    docs_with_spans = with_doc_key(docs).join(spans, "key", "left")
    data, n_bytes = F.col("data"), F.length("data")
    remaining_parts = F.transform(
        complement_spans(F.col("spans"), n_bytes), lambda gap: bytes_in(data, gap)
    )
    return evaluate_once(
        docs_with_spans, data=BYTE_UNIT.sequence(F.col("text"))
    ).select(
        "doc_id",
        n_bytes.cast("long").alias("n_bytes"),
        merged(F.col("spans"), n_bytes).alias("spans"),
        # array_join requires strings, but neither it nor the casts validate or alter the bytes.
        F.array_join(remaining_parts.cast("array<string>"), "")
        .cast("binary")
        .alias("remaining"),
    )


class SuffixArray(NamedTuple):
    """Sampled suffixes in byte order, stored as zero-padded strings with their left context."""

    suffix: np.ndarray
    suffix_length: np.ndarray
    before: np.ndarray  # Left context, stored in reverse.
    before_length: np.ndarray
    anchor: np.ndarray
    digest: np.ndarray

    @classmethod
    def build(cls, segments: pa.RecordBatch, window: int) -> "SuffixArray":
        """Index the suffix that starts at each segment's anchor."""
        segments = segments.take(row_indices_with_duplicates(segments))
        data, bounds = flat_bytes(segments["text"])
        before_length = segments["pivot"].to_numpy()
        start = bounds[:-1] + before_length
        suffix_length = bounds[1:] - start
        unsorted = cls(
            _to_fixed_width_strings(data, start, suffix_length, window),
            suffix_length,
            _to_fixed_width_strings(
                data[::-1],
                len(data) - start,
                before_length,
                window - min_anchor_length(window),
            ),
            before_length,
            segments["anchor"].to_numpy(),
            segments["digest"].to_numpy(),
        )
        return unsorted.take(np.argsort(unsorted.suffix))

    def take(self, indices: np.ndarray) -> "SuffixArray":
        return self._make(column[indices] for column in self)

    def merge(self, other: "SuffixArray") -> "SuffixArray":
        positions = np.searchsorted(self.suffix, other.suffix)
        return self._make(
            np.insert(column, positions, other_column)
            for column, other_column in zip(self, other)
        )

    def near(self, other: "SuffixArray", prefix_length: int) -> "SuffixArray":
        """Return the suffixes whose first ``prefix_length`` bytes match a suffix in ``other``."""
        prefixes = other.suffix[
            run_bounds(other.suffix.astype(f"S{prefix_length}"))[:-1]
        ]
        _to_byte_matrix(prefixes)[:, prefix_length:] = 0x00
        start = np.searchsorted(self.suffix, prefixes)
        _to_byte_matrix(prefixes)[:, prefix_length:] = 0xFF
        return self.take(
            concat_ranges(start, np.searchsorted(self.suffix, prefixes) - start)
        )

    def long_matches(self, window: int) -> pa.RecordBatch:
        """Return the span covered by each suffix's matches of at least ``window`` bytes, if any.

        Traverses the longest common prefix (LCP) intervals top-down, one nesting level at a time.
        Suffixes in an interval share a prefix whose length is the interval's depth. Those with the
        longest common left context are adjacent when sorted by that context, so only adjacent
        pairs are compared.
        """
        members = np.arange(len(self.suffix))
        left_rank = np.argsort(np.argsort(self.before))
        left_extent, right_extent = np.zeros((2, len(members)), np.int64)
        # LCP length of each member and its predecessor, or 0 at the start of an interval.
        lcp = np.zeros_like(members)
        lcp[1:] = _common_prefix_length(
            self.suffix, self.suffix_length, members[:-1], members[1:]
        )
        lcp[lcp < min_anchor_length(window)] = 0

        while (in_interval := (lcp > 0) | (np.roll(lcp, -1) > 0)).any():
            members = members[in_interval]
            lcp = lcp[in_interval]
            starts = np.flatnonzero(lcp == 0)
            interval = bounds_to_run_ids(np.append(starts, len(members)))
            depth = np.minimum.reduceat(np.where(lcp > 0, lcp, window), starts)[
                interval
            ]
            lcp[lcp == depth] = 0

            candidates = np.flatnonzero(self.before_length[members] + depth >= window)
            candidates = candidates[
                np.lexsort((left_rank[members[candidates]], interval[candidates]))
            ]
            pairs = np.stack([candidates[:-1], candidates[1:]])[
                :, np.diff(interval[candidates]) == 0
            ]
            left_lcp = _common_prefix_length(
                self.before, self.before_length, *members[pairs]
            )
            is_long_match = left_lcp + depth[pairs[0]] >= window
            for side in pairs[:, is_long_match]:
                left_extent[members[side]] = np.maximum(
                    left_extent[members[side]], left_lcp[is_long_match]
                )
                right_extent[members[side]] = depth[side]

        spans = {
            "start": self.before_length - left_extent,
            "end": self.before_length + right_extent,
        }
        return pa.record_batch(
            {"anchor": self.anchor, "digest": self.digest, **spans}
        ).filter(right_extent > 0)


class TieredSuffixIndex:
    """An incremental index. Level ``i``, if present, holds the suffix array of 2^i batches."""

    def __init__(self, window: int):
        self.window = window
        self.levels: dict[int, SuffixArray] = {}

    def add(self, segments: pa.RecordBatch) -> list[pa.RecordBatch]:
        """Index a batch and return both sides of each match within it or with earlier batches."""
        incoming = SuffixArray.build(segments, self.window)
        prefix_length = min_anchor_length(self.window)
        matches = [incoming.long_matches(self.window)]
        for level in self.levels.values():
            candidates = level.near(incoming, prefix_length)
            matches.append(
                candidates.merge(incoming.near(candidates, prefix_length)).long_matches(
                    self.window
                )
            )

        level_index = 0
        while level_index in self.levels:
            incoming = self.levels.pop(level_index).merge(incoming)
            level_index = level_index + 1
        self.levels[level_index] = incoming
        return matches


def _find_shard_matches(batches: Batches, window: int) -> Batches:
    """Yield one merged span per matched segment, since all its matches overlap at the anchor."""
    index = TieredSuffixIndex(window)
    chunks = (
        b.slice(i, _BATCH_ROWS) for b in batches for i in range(0, len(b), _BATCH_ROWS)
    )
    if match_batches := [matches for chunk in chunks for matches in index.add(chunk)]:
        by_segment = pa.Table.from_batches(match_batches).group_by(
            ["anchor", "digest"], use_threads=False
        )
        spans = by_segment.aggregate([("start", "min"), ("end", "max")])
        yield from spans.rename_columns(match_batches[0].schema.names).to_batches()


def _to_fixed_width_strings(
    data: np.ndarray, start: np.ndarray, length: np.ndarray, width: int
) -> np.ndarray:
    """Pad slices to a fixed width, appending the length so padding sorts before NUL bytes."""
    rows = sliding_window_view(np.pad(data, (0, width + 4)), width + 4)[start]
    rows *= np.arange(width + 4) < length[:, None]
    rows[:, width:] = length.astype(">u4")[:, None].view(np.uint8)
    return rows.view(f"S{width + 4}")[:, 0]


def _to_byte_matrix(strings: np.ndarray) -> np.ndarray:
    return strings.view(np.uint8).reshape(-1, strings.itemsize)


def _common_prefix_length(
    strings: np.ndarray, length: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    is_mismatch = _to_byte_matrix(strings[first]) != _to_byte_matrix(strings[second])
    is_mismatch[:, -1] = True
    return np.minimum(
        is_mismatch.argmax(axis=1), np.minimum(length[first], length[second])
    )
