"""Routes all occurrences of a repeated window of words or bytes to the same task.

A window's *anchor* is its fixed-length substring with the minimum hash, so identical windows have
identical anchors (winnowing; Schleimer, Wilkerson and Aiken, SIGMOD 2003). Consecutive windows with
the same anchor form a *segment*. Every window belongs to exactly one segment, so indexing the
segments for a set of anchors finds all duplicates of their windows without reading other texts.

Only segments whose anchor occurs at least twice are extracted, and identical segments are
deduplicated and counted before matching. An anchor shared by many distinct segments, such as one at
the edge of a boilerplate passage, would still cause data skew. Its windows are repartitioned by
progressively longer anchors, up to the whole window.
"""

from collections.abc import Callable
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.llm.batches import (
    MEGABYTE,
    Batches,
    concat_ranges,
    run_bounds,
    slice_batches_by_bytes,
)
from gleaner.llm.corpus import KEY_TYPE, with_doc_key
from gleaner.llm.spans import span
from gleaner.llm.words import mix64
from gleaner.operators.layout import evaluate_once, repartition_if_needed
from gleaner.storage import materialize_and_release

MAX_SEGMENTS_PER_ANCHOR = 500
MATCH_SCHEMA = "anchor long, digest long, start long, end long"

_SEGMENT_FIELDS = ("anchor", "start", "end", "pivot", "tail")
_SLACK_DIVISOR = 32
_CHUNK_WINDOWS = 1 << 16
_HASH_BASE = 0x9E3779B97F4A7C15


class TextUnit(NamedTuple):
    """Defines how text is split into symbols, such as words or bytes."""

    # Runs in a task: encodes texts as one integer per symbol, plus the bounds of each text.
    symbols: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    # Column expressions: split a text into a symbol sequence, and convert a span of it to text.
    sequence: Callable[[Column], Column]
    cut: Callable[[Column, Column], Column]


def find_repeated_spans(
    docs: DataFrame,
    unit: TextUnit,
    window: int,
    find_matches: Callable[[DataFrame, int], DataFrame],
    crowd: int = MAX_SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Return ``key`` and the unmerged ``spans`` of repeated windows for each document that has any.

    ``find_matches`` receives the distinct segments, at most ``crowd`` per anchor, and an upper
    bound on their count. The columns are ``anchor``, ``digest``, ``text``, ``copies`` and ``pivot``
    (the anchor's offset). It must return each segment's duplicate spans as ``MATCH_SCHEMA``.
    """
    if window < 1:
        raise ValueError("A window needs at least one symbol")
    zero = F.lit(0).cast("long")
    texts = with_doc_key(docs).select(
        "key", zero.alias("offset"), zero.alias("tail"), "text"
    )
    slack = window - min_anchor_length(window)
    segment_dfs = []
    n_segments = 0
    while True:
        segments = materialize_and_release(
            _find_candidate_segments(texts, unit, window, slack)
        )
        n_segments += segments.count()
        distinct_counts = segments.groupBy("anchor").agg(
            F.count_distinct("digest").alias("n")
        )
        skewed_anchors = distinct_counts.filter(F.col("n") > crowd).select("anchor")
        if (
            not slack
            or (skewed_anchors := materialize_and_release(skewed_anchors)).isEmpty()
        ):
            segment_dfs.append(segments)
            break
        segment_dfs.append(segments.join(skewed_anchors, "anchor", "left_anti"))
        texts = segments.join(skewed_anchors, "anchor", "left_semi").select(
            *texts.columns
        )
        slack //= _SLACK_DIVISOR

    segments = reduce(DataFrame.unionByName, segment_dfs)
    distinct_segments = segments.groupBy("anchor", "digest", "pivot", "text").agg(
        F.count("*").alias("copies")
    )
    matches = materialize_and_release(find_matches(distinct_segments, n_segments))
    doc_span = span(F.expr("offset + start"), F.expr("offset + end + tail"))
    return materialize_and_release(
        segments.join(matches, ["anchor", "digest"])
        .groupBy("key")
        .agg(F.collect_set(doc_span).alias("spans"))
    )


def min_anchor_length(window: int) -> int:
    """Return the minimum anchor length: long enough to be rare, yet shared by many windows."""
    return max(1, window // 3)


def row_indices_with_duplicates(segments: pa.RecordBatch) -> np.ndarray:
    """Return all row indices, then those with ``copies > 1`` again. Two copies suffice to match."""
    duplicate_rows = np.flatnonzero(segments["copies"].to_numpy() > 1)
    return np.concatenate([np.arange(len(segments)), duplicate_rows])


def _find_candidate_segments(
    texts: DataFrame, unit: TextUnit, window: int, slack: int
) -> DataFrame:
    """Return the segments whose anchor, of length ``window - slack``, occurs at least twice."""
    locations = materialize_and_release(
        _locate_segments(repartition_if_needed(texts), unit, window, slack)
    )
    repeated_anchors = materialize_and_release(
        locations.groupBy("anchor").count().filter("count > 1")
    )
    candidates = (
        locations.join(repeated_anchors, "anchor", "left_semi")
        .groupBy("key", "offset")
        .agg(F.collect_set(F.struct(*_SEGMENT_FIELDS)).alias("marks"))
    )

    def extract_segment(location: Column) -> Column:
        return F.struct(
            location["anchor"].alias("anchor"),
            location["pivot"].alias("pivot"),
            (F.col("offset") + location["start"]).alias("offset"),
            (F.col("tail") + location["tail"]).alias("tail"),
            unit.cut(F.col("sequence"), location).alias("text"),
        )

    candidate_texts = texts.join(materialize_and_release(candidates), ["key", "offset"])
    return (
        evaluate_once(candidate_texts, sequence=unit.sequence(F.col("text")))
        .select("key", F.inline(F.transform("marks", extract_segment)))
        .withColumn("digest", F.xxhash64("text"))
    )


def _locate_segments(
    texts: DataFrame, unit: TextUnit, window: int, slack: int
) -> DataFrame:
    """Return each segment's position in its text and its anchor hash."""

    def locate(batches: Batches) -> Batches:
        finder = _SegmentFinder(window, slack)
        for batch in slice_batches_by_bytes(batches, 4 * MEGABYTE):
            symbols, bounds = unit.symbols(batch["text"])
            for start, stop in pairwise(_chunk_bounds(bounds)):
                if len(chunk := symbols[start : stop + window - 1]) < window:
                    break
                row, *fields = finder.stretches(chunk, bounds - start)
                columns = [batch["key"].take(row), batch["offset"].take(row), *fields]
                yield pa.record_batch(columns, ["key", "offset", *_SEGMENT_FIELDS])

    schema = f"key {KEY_TYPE}, offset long, " + ", ".join(
        f"{name} long" for name in _SEGMENT_FIELDS
    )
    return texts.drop("tail").mapInArrow(locate, schema)


def _chunk_bounds(bounds: np.ndarray) -> np.ndarray:
    """Return bounds of CPU-cache-sized chunks. A text's split points depend only on that text."""
    n_chunks = -(-np.diff(bounds) // _CHUNK_WINDOWS)
    split_points = (
        np.repeat(bounds[:-1], n_chunks) + concat_ranges(0, n_chunks) * _CHUNK_WINDOWS
    )
    return np.append(split_points, bounds[-1])[
        run_bounds(split_points // _CHUNK_WINDOWS)
    ]


class _SegmentFinder:
    """Finds the segments in a chunk of symbols using a polynomial hash modulo 2^64."""

    def __init__(self, window: int, slack: int):
        self.window, self.slack = window, slack
        self.powers, self.inverse_powers = (
            np.cumprod(np.full(2 * _CHUNK_WINDOWS + window, base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )

    def stretches(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the row index of each segment's text, followed by its ``_SEGMENT_FIELDS``."""
        prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(mix64(symbols) * self.powers[: len(symbols)], out=prefix_sums[1:])
        length = self.window - self.slack
        anchors = (prefix_sums[length:] - prefix_sums[:-length]) * self.inverse_powers[
            : len(prefix_sums) - length
        ]
        pivots = self._lowest_places(anchors)

        edges = np.concatenate([bounds, bounds - self.window + 1])
        split_points = np.union1d(
            run_bounds(pivots), edges[(edges > 0) & (edges < len(pivots))]
        )
        start = split_points[:-1]
        end = split_points[1:] + self.window - 1
        row = np.searchsorted(bounds, start, side="right") - 1
        within_text = end <= bounds[row + 1]
        row = row[within_text]
        start = start[within_text]
        end = end[within_text]

        # Periodic text produces runs of identical segments. The first and last suffice to detect
        # the duplicate, and the first one's tail extends its matches over the dropped segments.
        runs = run_bounds(
            row, (prefix_sums[end] - prefix_sums[start]) * self.inverse_powers[start]
        )
        first, last = runs[:-1], runs[1:] - 1
        tail = np.zeros_like(start)
        tail[first] = start[last] - start[first]
        endpoints = np.union1d(first, last)
        row, start, end, pivot = (
            row[endpoints],
            start[endpoints],
            end[endpoints],
            pivots[start[endpoints]],
        )
        anchor = anchors[pivot].view(np.int64)
        return (
            row,
            anchor,
            start - bounds[row],
            end - bounds[row],
            pivot - start,
            tail[endpoints],
        )

    def _lowest_places(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of the leftmost minimum in each window of ``slack + 1`` hashes."""
        minima = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
            len(hashes), dtype=np.uint64
        )
        width = 1
        while step := min(width, self.slack + 1 - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width += step
        return minima.astype(np.int32)
