"""Ranking, row numbering and gaps-and-islands without shuffling a whole group to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleaner.functions.vectors import array_literal
from gleaner.storage import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row's index within its partition in this many low bits.
_ROW_BITS = 33
_MASK_BITS = 64


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``rank``.

    Spark limits each group to ``k`` rows per task before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def number_rows(
    df: DataFrame, order_by: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers by ``order_by``, which must define a total order.

    The rows are sorted in parallel; only the size of each sorted partition is collected.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=start
    )
    offset = array_literal(offsets)[partition_id]
    return sorted_df.withColumn(
        output_col, offset + F.col(output_col) % (1 << _ROW_BITS)
    )


def find_longest_runs(
    df: DataFrame, key_col: str, step_col: str, chunk_size: int = 10_000
) -> DataFrame:
    """Return ``n_steps`` and the ``longest_run`` of consecutive steps for each key.

    Steps must be distinct per key. Runs are first found within chunks of steps. Only those that
    touch a chunk boundary, at most two per chunk, are then merged across chunks.
    """

    def merge_adjacent_runs(runs: DataFrame, scope: Column) -> DataFrame:
        cumulative_window = Window.partitionBy(key_col, "scope").orderBy("last")
        return (
            runs.withColumn("scope", scope)
            .withColumn(
                "skipped", F.col("last") - F.sum("length").over(cumulative_window)
            )
            .groupBy(key_col, "scope", "skipped")
            .agg(F.max("last").alias("last"), F.sum("length").alias("length"))
        )

    offset_in_chunk = F.pmod("last", F.lit(chunk_size))
    chunk = F.col("last") - offset_in_chunk
    is_interior = (offset_in_chunk >= F.col("length")) & (
        offset_in_chunk < chunk_size - 1
    )
    unit_runs = df.select(
        key_col, F.col(step_col).alias("last"), F.lit(1).alias("length")
    )
    runs = merge_adjacent_runs(
        merge_adjacent_runs(unit_runs, chunk), F.when(is_interior, chunk)
    )
    return runs.groupBy(key_col).agg(
        F.sum("length").alias("n_steps"), F.max("length").alias("longest_run")
    )


def find_first_free_positions(occupied: DataFrame, key_col: str, k: int) -> DataFrame:
    """Return the ``k`` smallest unused ``position`` values (0-based) for each key.

    A key's distinct positions are packed into one bitmask per block of 64. With n positions
    occupied, the result lies within the first n + k. Usually the first block has enough free
    positions, in which case no other blocks are built.
    """
    bits = occupied.selectExpr(
        key_col,
        f"position div {_MASK_BITS} AS block",
        f"shiftleft(1L, int(position % {_MASK_BITS})) AS mask",
    )
    first_mask = F.bit_or(F.when(F.col("block") == 0, F.col("mask")).otherwise(0))
    first_blocks = materialize(
        bits.groupBy(key_col).agg(first_mask.alias("mask"), F.count("*").alias("n"))
    )
    has_capacity = F.bit_count("mask") + k <= _MASK_BITS

    overflow_keys = first_blocks.filter(~has_capacity)
    empty_blocks = overflow_keys.selectExpr(
        key_col,
        f"explode(sequence(0L, (n + {k}) div {_MASK_BITS})) AS block",
        "0L AS mask",
    )
    blocks = (
        bits.join(overflow_keys, key_col, "left_semi")
        .unionByName(empty_blocks)
        .groupBy(key_col, "block")
        .agg(F.bit_or("mask").alias("mask"))
        .unionByName(
            first_blocks.filter(has_capacity).selectExpr(key_col, "0L AS block", "mask")
        )
    )
    free_bits_expr = (
        f"filter(sequence(0, {_MASK_BITS - 1}), bit -> getbit(mask, bit) = 0)"
    )
    free_bits = blocks.selectExpr(
        key_col, "block", f"explode(slice({free_bits_expr}, 1, {k})) AS bit"
    )
    positions = free_bits.selectExpr(key_col, f"block * {_MASK_BITS} + bit AS position")
    return top_k(positions, [key_col], ["position"], k)
