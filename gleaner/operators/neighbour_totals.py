"""Dual-tree neighbour aggregation without enumerating point pairs (Gray and Moore, NIPS 2000).

Points are grouped into bounding boxes. If all or none of the point pairs between two boxes are
within a margin, the box pair is resolved from its aggregates. A box pair that straddles a margin
is split further, only along the unresolved axis, so the cost in dense regions scales with the
number of points rather than the number of pairs.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.operators.proximity import filter_finite_points, grid_cell, proximity_join
from gleaner.storage import materialize_as_table

# Boxes with at most this many points split directly into points; larger boxes split into slices.
LEAF_POINTS = 16
_SLICES = 8


def aggregate_neighbours(
    left: DataFrame, right: DataFrame, margins: Sequence[float]
) -> DataFrame:
    """Return one row per point and ``margin`` within which it has neighbours in the other table.

    Both inputs need ``x``, ``y``, a weight ``n`` and a ``label``. The result contains the point's
    ``is_left``, ``n`` and ``label``, the neighbours' total weight ``n_near``, and ``mixed``, which
    is true if the neighbours have more than one distinct non-null label.
    """
    margins, cell_width = sorted(set(margins)), max(margins)
    sides = [
        filter_finite_points(df).select(
            F.lit(is_left).alias("is_left"), "x", "y", "n", "label"
        )
        for is_left, df in ((True, left), (False, right))
    ]
    points = (
        sides[0].union(sides[1]).withColumn("point", F.monotonically_increasing_id())
    )
    cell = F.struct(*(grid_cell(F.col(axis), cell_width) for axis in "xy"))
    points, boxes = _assign_boxes(points, F.col("is_left").cast("bigint"), cell)
    corners = boxes.selectExpr(
        "is_left", "facts.x_low AS x", "facts.y_low AS y", "facts"
    )
    pairs = proximity_join(
        corners.filter("is_left").selectExpr("x", "y", "facts AS a"),
        corners.filter("NOT is_left").selectExpr("x", "y", "facts AS b"),
        2.001 * cell_width,
    )

    memberships, resolved = [points], []
    while True:
        pairs = materialize_as_table(_classify_box_pairs(pairs, margins))
        resolved.append(pairs.filter("axis IS NULL"))
        unresolved = pairs.filter("axis IS NOT NULL")
        if unresolved.isEmpty():
            break
        points, boxes = _split_boxes(points, boxes, unresolved)
        memberships.append(points)
        pairs = unresolved.selectExpr(
            "xxhash64(a.box, axis) in_a", "xxhash64(b.box, axis) in_b"
        )
        for side in "ab":
            child_boxes = boxes.selectExpr(f"parent AS in_{side}", f"facts AS {side}")
            pairs = pairs.join(child_boxes, f"in_{side}")
    return _aggregate_per_point(
        reduce(DataFrame.union, memberships), reduce(DataFrame.union, resolved)
    )


def _assign_boxes(
    points: DataFrame, parent: Column, child_key: Column
) -> tuple[DataFrame, DataFrame]:
    """Assign a ``box`` by parent and child key, returning the points and per-box statistics."""
    box_cols = parent.alias("parent"), F.xxhash64(parent, child_key).alias("box")
    points = materialize_as_table(
        points.select("point", "is_left", "x", "y", "n", "label", *box_cols)
    )
    label_hash = F.when(F.col("label").isNotNull(), F.xxhash64("label"))
    totals = F.struct(
        "box",
        F.sum("n").alias("n"),
        F.min(label_hash).alias("low"),
        F.max(label_hash).alias("high"),
    )
    box_stats = F.struct(
        totals.alias("totals"),
        F.count("*").alias("size"),
        *(F.min(axis).alias(f"{axis}_low") for axis in "xy"),
        *(F.max(axis).alias(f"{axis}_high") for axis in "xy"),
    )
    boxes = points.groupBy("is_left", "parent", "box").agg(box_stats.alias("facts"))
    return points, materialize_as_table(boxes)


def _split_boxes(
    points: DataFrame, boxes: DataFrame, unresolved: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split each box along every axis on which it has an unresolved pair."""

    def slice_index(axis: str) -> Column:
        low = F.col(f"facts.{axis}_low")
        high = F.col(f"facts.{axis}_high")
        relative_position = F.try_divide(F.col(axis) - low, high - low)
        return F.when(F.col("axis") == axis, F.floor(relative_position * _SLICES))

    splits = unresolved.select(
        F.explode(F.array("a.box", "b.box")).alias("box"), "axis"
    ).distinct()
    splits = materialize_as_table(splits.join(boxes.select("box", "facts"), "box"))
    child_key = F.when(F.col("facts.size") <= LEAF_POINTS, F.xxhash64("x", "y"))
    child_key = F.coalesce(child_key, slice_index("x"), slice_index("y"))
    return _assign_boxes(
        points.join(splits, "box"), F.xxhash64("box", "axis"), child_key
    )


def _classify_box_pairs(pairs: DataFrame, margins: Sequence[float]) -> DataFrame:
    """Return totals for box pairs within any margin, and the split ``axis`` (null if resolved)."""
    gaps = [
        F.expr(f"{p}.{axis}_low - {q}.{axis}_high")
        for p, q in ("ab", "ba")
        for axis in "xy"
    ]
    min_matching_margin = F.coalesce(
        *(F.when(F.greatest(*gaps) < margin, margin) for margin in margins)
    )

    def axis_if_unresolved(axis: str) -> Column:
        max_distance = F.expr(
            f"greatest(a.{axis}_high - b.{axis}_low, b.{axis}_high - a.{axis}_low)"
        )
        return F.when(max_distance >= F.col("tightest"), axis)

    split_axis = F.coalesce(axis_if_unresolved("x"), axis_if_unresolved("y")).alias(
        "axis"
    )
    matching_margins = F.filter(
        F.lit(margins), lambda margin: margin >= F.col("tightest")
    ).alias("margins")
    pairs_in_range = pairs.withColumn("tightest", min_matching_margin).dropna(
        subset="tightest"
    )
    return pairs_in_range.select(
        F.expr("a.totals AS a"), F.expr("b.totals AS b"), matching_margins, split_axis
    )


def _aggregate_per_point(memberships: DataFrame, resolved: DataFrame) -> DataFrame:
    symmetric_pairs = F.expr(
        "inline(array(struct(a.box, b AS near), struct(b.box, a AS near)))"
    )
    agg_exprs = (
        F.sum("n_near").alias("n_near"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    box_totals = (
        resolved.select(symmetric_pairs, F.explode("margins").alias("margin"))
        .selectExpr("box", "margin", "near.n AS n_near", "near.low", "near.high")
        .groupBy("box", "margin")
        .agg(*agg_exprs)
    )
    return (
        memberships.join(materialize_as_table(box_totals), "box")
        .groupBy("point", "is_left", "n", "label", "margin")
        .agg(*agg_exprs)
        .withColumn("mixed", ~F.col("low").eqNullSafe(F.col("high")))
        .drop("point", "low", "high")
    )
