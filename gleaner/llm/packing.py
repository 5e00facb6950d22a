"""Packs document chunks into fixed-capacity sequences using bulk-synchronous best-fit bin packing.

Each superstep processes the whole corpus:

1. Open new sequences, using a lower bound on how many are still needed.
2. Range-sort the pending pieces together with the gaps (free space in sequences), longest first.
3. Scan that order with a stack: a gap is pushed, and a piece pops the smallest gap that fits it and
   has not been taken by an earlier piece. The stack height can be derived from a row's rank, and
   only rows at the same height can match, so all heights are processed in parallel.
4. Place the matched pieces and shrink their gaps.

Only piece and gap counts, per length and per range partition, are collected to the driver.
"""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleaner.functions.vectors import array_literal
from gleaner.operators.ranking import number_rows
from gleaner.storage import materialize_and_release


def pack_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, based on its ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Equal-length and duplicate
    rows each get their own slot, but ties are broken nondeterministically. Rows with a null or
    non-positive length take no space and get nulls; a length over ``capacity`` raises ValueError.
    Existing ``sequence_id`` and ``offset`` columns are replaced and all others are preserved.
    Empty input returns an empty result.
    """
    indexed_df = materialize_and_release(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("row"),
            F.monotonically_increasing_id().alias("piece"),
            F.col("length").cast("long").alias("size"),
        )
    )
    # Pending pieces have a null sequence_id, gaps have a null piece, and placed pieces have both set.
    null_long = F.lit(None).cast("long")
    state = indexed_df.filter("size > 0").select(
        "piece", "size", null_long.alias("sequence_id")
    )
    placed_dfs = [state.withColumn("offset", null_long).limit(0)]
    n_sequences = 0
    while True:
        piece_counts, gap_counts = _compute_size_histograms(state, capacity)
        if not piece_counts.any():
            break
        n_new = _min_sequences_needed(piece_counts, gap_counts)
        new_sequences = pieces.sparkSession.range(n_sequences, n_sequences + n_new)
        state = state.union(new_sequences.select(null_long, F.lit(capacity), "id"))
        n_sequences += n_new
        gap_counts[capacity] += n_new

        next_state = materialize_and_release(
            _place_pieces(
                state, _match_pieces_to_gaps(state, piece_counts, gap_counts), capacity
            )
        )
        is_placed = F.col("piece").isNotNull() & F.col("sequence_id").isNotNull()
        placed_dfs.append(next_state.filter(is_placed))
        state = next_state.filter(~is_placed & (F.col("size") > 0)).drop("offset")

    placements = reduce(DataFrame.unionByName, placed_dfs)
    return indexed_df.join(placements, "piece", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate ``ids`` by offset for each ``sequence_id``, listing ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed_df.filter(F.col("sequence_id").isNotNull()).groupBy(
        "sequence_id"
    )
    return sequences.agg(sorted_pieces.alias("pieces")).select(
        "sequence_id",
        F.array_join(F.col("pieces.ids").cast("array<string>"), "")
        .cast("binary")
        .alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _compute_size_histograms(state: DataFrame, capacity: int) -> np.ndarray:
    """Count the pending pieces and the gaps of each size up to ``capacity``."""
    capped_size = F.least("size", F.lit(capacity + 1))
    counts = np.zeros((2, capacity + 2), np.int64)
    for is_gap, length, n in (
        state.groupBy(F.isnull("piece"), capped_size).count().collect()
    ):
        counts[int(is_gap), length] = n
    if counts[0, -1]:
        raise ValueError(
            f"{counts[0, -1]} pieces are longer than the capacity {capacity}"
        )
    return counts[:, :-1]


def _reverse_cumsum(counts: np.ndarray) -> np.ndarray:
    """Return, for each size, the sum of ``counts`` at that size and above."""
    return np.cumsum(counts[::-1])[::-1]


def _min_sequences_needed(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed.

    Pieces of a given size or more need enough total space, and enough slots, in gaps at least
    that large.
    """
    capacity = len(gap_counts) - 1
    sizes = np.arange(len(gap_counts))
    space_bounds = -(_reverse_cumsum((gap_counts - piece_counts) * sizes) // capacity)
    cum_pieces = _reverse_cumsum(piece_counts)
    cum_gaps = _reverse_cumsum(gap_counts)
    slot_bounds = (
        -((cum_gaps[s::s].sum() - cum_pieces[s]) // (capacity // s))
        for s in np.flatnonzero(piece_counts)
    )
    return int(max(0, *space_bounds, *slot_bounds))


def _match_pieces_to_gaps(
    state: DataFrame, piece_counts: np.ndarray, gap_counts: np.ndarray
) -> DataFrame:
    """Return each pending piece with the ``sequence_id`` of its matched gap, or null if unmatched."""

    def lookup_by_size(values: np.ndarray) -> Column:
        return array_literal(values.tolist())[F.col("size").cast("int")]

    # Replicate gaps that fit several of the longest pieces, so that short pieces don't take a
    # superstep each. The last slot of such a gap is reserved for a best-fit piece.
    sizes, (shortest, longest) = (
        np.arange(len(gap_counts)),
        np.flatnonzero(piece_counts)[[0, -1]],
    )
    slots_per_gap = np.maximum(sizes // longest - 1, sizes >= shortest)
    is_gap = F.isnull("piece")
    n_copies = F.when(is_gap, lookup_by_size(slots_per_gap)).otherwise(1).cast("int")
    exploded_df = state.withColumn(
        "offer", F.explode(F.array_repeat(F.lit(0), n_copies))
    ).drop("offer")
    ranked_df = number_rows(
        exploded_df, [F.desc("size"), "piece", "sequence_id"], "rank", start=0
    )

    longer_pieces = _reverse_cumsum(piece_counts) - piece_counts
    fitting_gaps = _reverse_cumsum(gap_counts * slots_per_gap)
    stack_height = F.when(
        is_gap, F.col("rank") - 2 * lookup_by_size(longer_pieces)
    ).otherwise(2 * lookup_by_size(fitting_gaps) - F.col("rank") - 1)
    prev_sequence_id = F.lag("sequence_id").over(
        Window.partitionBy("height").orderBy("rank")
    )
    return (
        ranked_df.withColumn("height", stack_height)
        .select("piece", "size", prev_sequence_id.alias("sequence_id"))
        .filter(~is_gap)
    )


def _place_pieces(state: DataFrame, matched_df: DataFrame, capacity: int) -> DataFrame:
    """Return the next state, including the newly placed pieces and their ``offset``."""
    is_gap = F.isnull("piece")
    unmatched_key = F.when(F.isnull("sequence_id"), F.col("piece"))
    # The gap sorts first in its sequence, so a running sum gives the free space after each piece.
    running_window = Window.partitionBy("sequence_id", "unmatched").orderBy("piece")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    free_space = F.sum(F.when(is_gap, F.col("size")).otherwise(-F.col("size")))
    return (
        state.filter(is_gap)
        .unionByName(matched_df)
        .withColumn("unmatched", unmatched_key)
        .select(
            "piece",
            F.when(is_gap, free_space.over(full_window))
            .otherwise(F.col("size"))
            .alias("size"),
            "sequence_id",
            (capacity - free_space.over(running_window) - F.col("size")).alias(
                "offset"
            ),
        )
    )
