"""Helpers that tune Spark's physical execution without changing query results."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.storage import materialize


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if at least half the cores would otherwise be idle.

    Intended for inputs to transformations that cost much more per byte than a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating them in later filters and joins.

    Use this for expensive expressions. Catalyst inlines a projected expression into every
    predicate it pushes down, but cannot push a predicate through the generator that produces
    its column.
    """
    fields = F.struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = (f"`{name}`" for name in rows.columns if name not in columns)
    return rows.select(*passthrough_cols, F.inline(F.array(fields)))


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have skewed join keys, to an aggregate with one row per key.

    Adaptive query execution splits skewed partitions only if both sides of the join come directly
    from a shuffle, which an aggregation on the join key prevents. Checkpointing the aggregate
    re-enables skew handling, and Spark can still broadcast it if it is small.
    """
    return rows.join(materialize(lookup), on if isinstance(on, str) else list(on), how)


def deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch before a streaming ``dropDuplicates``.

    That operator has no partial aggregation, so it would shuffle every copy of a frequent row to
    a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema)
