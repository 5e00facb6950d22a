"""Spatial joins between DataFrames of points with ``x`` and ``y`` columns.

Two points are *near* if their ``x`` and their ``y`` each differ by less than a margin. All
joins here are equi-joins on grid cells followed by a filter on that exact predicate.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleaner.functions.numbers import is_finite
from gleaner.storage import materialize

# In multiples of the margin. Above 1, three cells per axis cover a point's search box; below 2,
# no search box fits strictly inside a cell, which ``reduce_to_skyline`` relies on.
CELL_WIDTH = 1.5
# For joins to sparse targets: halves probe replication but doubles the comparisons.
SPARSE_CELL_WIDTH = 2 * CELL_WIDTH
COLOCATED_SALT_BUCKETS = 64
DENSE_CELL_THRESHOLD = 256
RADIUS_GROWTH = 8
MAX_RADII = 8


def grid_cell(coordinate: Column, width: float) -> Column:
    """Return the grid cell index as a double to avoid overflow, normalizing -0.0 to 0.0."""
    return F.rint(coordinate / width) + 0.0


def filter_finite_points(points: DataFrame) -> DataFrame:
    """Return the points with finite coordinates, since no others can match."""
    return points.filter(is_finite(F.col("x")) & is_finite(F.col("y")))


def proximity_join(
    probes: DataFrame, targets: DataFrame, margin: float, sparse: bool = False
) -> DataFrame:
    """Return each near pair once, with the target's coordinates as ``near_x`` and ``near_y``.

    Each probe is replicated to about five cells, so ``probes`` should be the smaller side.
    Co-located rows are compared individually: deduplicate or aggregate them first, or use
    ``proximity_join_rows``. If the targets are known to be sparse, as a skyline is, set
    ``sparse`` to use wider cells and reduce replication to about three copies.
    """
    if not margin > 0:
        raise ValueError(f"The margin must be positive, not {margin}")
    width = (SPARSE_CELL_WIDTH if sparse else CELL_WIDTH) * margin

    def explode_candidate_cells(axis: str) -> Column:
        cells = (
            grid_cell(F.col(axis) + offset, width) for offset in (-margin, 0.0, margin)
        )
        return F.explode(F.array_distinct(F.array(*cells)))

    probe_cells = (
        filter_finite_points(probes)
        .withColumn("cell_x", explode_candidate_cells("x"))
        .withColumn("cell_y", explode_candidate_cells("y"))
    )
    target_points = filter_finite_points(targets).withColumnsRenamed(
        {"x": "near_x", "y": "near_y"}
    )
    # Derive the target's cell in the join condition to avoid shuffling extra columns.
    same_cell = [
        probe_cells[f"cell_{axis}"] == grid_cell(F.col(f"near_{axis}"), width)
        for axis in "xy"
    ]
    # Force a sort-merge join: Spark's size estimates ignore replication, so it over-broadcasts.
    pairs = probe_cells.join(target_points.hint("merge"), same_cell)
    chebyshev_distance = F.expr("greatest(abs(x - near_x), abs(y - near_y))")
    return pairs.filter(chebyshev_distance < margin).drop("cell_x", "cell_y")


def proximity_join_rows(
    probes: DataFrame, probe_id: str, targets: DataFrame, target_id: str, margin: float
) -> DataFrame:
    """Run ``proximity_join`` on DataFrames in which any number of rows may share a point.

    Distinct points are matched first and rows joined back afterwards, so co-located rows that
    don't match cost very little. Rows are salted by id to spread the output pairs of skewed
    points across many tasks.
    """
    probe_key = ["x", "y", "shard"]
    target_key = ["near_x", "near_y", "near_shard"]
    probes, targets = (
        materialize(
            df.withColumn(
                salt_col, F.pmod(F.xxhash64(id_col), F.lit(COLOCATED_SALT_BUCKETS))
            )
        )
        for df, salt_col, id_col in (
            (probes, "shard", probe_id),
            (targets, "near_shard", target_id),
        )
    )
    matches = proximity_join(
        probes.select(probe_key).distinct(),
        targets.select("x", "y", "near_shard").distinct(),
        margin,
    )
    return (
        matches.join(probes, probe_key)
        .join(targets.withColumnsRenamed({"x": "near_x", "y": "near_y"}), target_key)
        .drop("shard", "near_shard")
    )


def reduce_to_skyline(points: DataFrame, margin: float, *label_cols: str) -> DataFrame:
    """Reduce ``points`` to each cell's skyline, preserving which labels any position is near.

    A position's search box always covers a corner of each cell that it overlaps. A point is
    therefore redundant if, towards each corner, it is dominated by another in the same cell with
    the same labels. Of n points scattered over a cell about 4 ln n remain, which keeps joins
    between dense cells linear.

    Points are aggregated to one row per ``x`` before a cell is shuffled to a single task. At
    millimetre precision this leaves some thousands of rows, regardless of the input size.
    """
    width = CELL_WIDTH * margin
    y_bounds = (
        _with_cells(points, width)
        .groupBy("cell_x", "cell_y", *label_cols, "x")
        .agg(F.min("y").alias("low"), F.max("y").alias("high"))
    )
    cell_window = Window.partitionBy("cell_x", "cell_y", *label_cols)
    west, east = (
        cell_window.orderBy(direction("x")).rowsBetween(Window.unboundedPreceding, -1)
        for direction in (F.asc, F.desc)
    )
    low, high = F.col("low"), F.col("high")
    low_dominated = (F.min(low).over(west) <= low) & (F.min(low).over(east) <= low)
    high_dominated = (F.max(high).over(west) >= high) & (F.max(high).over(east) >= high)
    skyline_ys = F.array(
        F.when(low_dominated, None).otherwise(low),
        F.when(high_dominated, None).otherwise(high),
    )
    return (
        y_bounds.select(*label_cols, "x", F.array_distinct(skyline_ys).alias("exposed"))
        .select(*label_cols, "x", F.explode("exposed").alias("y"))
        .filter(F.col("y").isNotNull())
    )


def find_nearest(
    probes: DataFrame, targets: DataFrame, max_distance: float
) -> DataFrame:
    """Find each distinct probe point's nearest target closer than ``max_distance``, if any.

    Returns ``x``, ``y``, the Euclidean ``distance`` and the target's other columns, whose sort
    order breaks ties. The search starts at a radius at which no cell is dense and expands only
    for the points that are still unmatched.
    """
    target_cols = [name for name in targets.columns if name not in ("x", "y")]
    targets = materialize(_first_per_point(targets, *target_cols))
    radii = [max_distance / RADIUS_GROWTH, max_distance]
    while len(radii) < MAX_RADII and _has_dense_cell(targets, radii[0]):
        radii.insert(0, radii[0] / RADIUS_GROWTH)

    def search_within_radius(points: DataFrame, radius: float) -> DataFrame:
        """Return each point with its nearest target within ``radius``, or nulls if unmatched."""
        distance = F.expr(
            "sqrt((x - near_x) * (x - near_x) + (y - near_y) * (y - near_y))"
        )
        candidates = (
            proximity_join(points, targets, radius, sparse=radius == radii[0])
            .filter(distance < radius)
            .select("x", "y", distance.alias("distance"), *target_cols)
            .unionByName(points, allowMissingColumns=True)
        )
        return _first_per_point(candidates, F.asc_nulls_last("distance"), *target_cols)

    unmatched = materialize(probes.select("x", "y").distinct())
    matches = []
    for radius in radii:
        if matches and unmatched.isEmpty():
            break
        nearest = materialize(search_within_radius(unmatched, radius))
        matches.append(nearest.filter("distance IS NOT NULL"))
        unmatched = nearest.filter("distance IS NULL").select("x", "y")
    return reduce(DataFrame.union, matches)


def _first_per_point(df: DataFrame, *order_by: str | Column) -> DataFrame:
    """Return the first row for each point according to ``order_by``.

    Spark applies the limit per task before the shuffle, with narrower rows than ``min(struct)``.
    """
    rank = F.row_number().over(Window.partitionBy("x", "y").orderBy(*order_by))
    return df.withColumn("point_rank", rank).filter("point_rank = 1").drop("point_rank")


def _with_cells(points: DataFrame, width: float) -> DataFrame:
    return filter_finite_points(points).withColumns(
        {"cell_x": grid_cell(F.col("x"), width), "cell_y": grid_cell(F.col("y"), width)}
    )


def _has_dense_cell(points: DataFrame, margin: float) -> bool:
    cell_counts = (
        _with_cells(points, CELL_WIDTH * margin).groupBy("cell_x", "cell_y").count()
    )
    return not cell_counts.filter(F.col("count") > DENSE_CELL_THRESHOLD).isEmpty()
