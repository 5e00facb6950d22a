"""Column expressions over arrays of spans: structs with a ``start`` and an exclusive ``end``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def span(start: Column, end: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the maximal spans of ``[0, length)`` not covered by ``spans``, in sorted order.

    Null ``spans`` is treated as empty. A position is uncovered exactly when as many spans have
    ended as have started, so starts and ends can be sorted independently and then zipped.
    """
    starts, ends = (
        F.sort_array(F.coalesce(spans[field], F.array())) for field in ("start", "end")
    )
    gaps = F.zip_with(
        F.concat(F.array(F.lit(0)), ends), F.concat(starts, F.array(length)), span
    )
    return F.filter(gaps, lambda gap: gap["start"] < gap["end"])


def merged(spans: Column, length: Column) -> Column:
    """Merge overlapping or adjacent ``spans`` and return them in sorted order."""
    return complement_spans(complement_spans(spans, length), length)


def total_length(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, one: acc + one["end"] - one["start"]
    )


def slice_by_span(array: Column, one: Column) -> Column:
    return F.slice(array, one["start"] + 1, one["end"] - one["start"])


def bytes_in(data: Column, one: Column) -> Column:
    return F.substring(data, one["start"] + 1, one["end"] - one["start"])
