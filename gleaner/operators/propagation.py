"""Label propagation by multi-source breadth-first search over neighbouring points."""

import heapq
import math
from collections import defaultdict
from itertools import count, product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.operators.proximity import (
    filter_finite_points,
    grid_cell,
    proximity_join,
    reduce_to_skyline,
)
from gleaner.operators.ranking import number_rows
from gleaner.sources.buckets import append_batch, read_buckets
from gleaner.storage import materialize_as_table, create_scratch_dir

TILE_POINTS = 50_000

_UNREACHED = 2**31 - 1
# Grid square width, in margins. Points are sorted by square to keep tiles spatially compact.
_SQUARE_WIDTH = 64
_SQUARE = ["square_y", "square_x"]
_BUCKETS = 1024
_STATE_SCHEMA = "tile bigint, x double, y double, hops int, label string, bucket bigint"


def propagate_labels(
    sources: DataFrame, points: DataFrame, margin: float, tile_points: int = TILE_POINTS
) -> DataFrame:
    """Assign each point the string ``label`` of the source that is the fewest hops away.

    Returns ``x``, ``y``, ``hops`` and ``label`` for each distinct reachable point. Ties are
    broken by the smallest label.

    The points are partitioned once into tiles of at most ``tile_points``, with at least one tile
    per core. Each iteration reads only the tiles near the frontier, expands one hop into them
    with a join, searches each tile locally, and appends the updated rows. The iteration count
    therefore depends on how often a path crosses a tile boundary, not on its length.
    """
    square_cols = {
        f"square_{axis}": grid_cell(F.col(axis), _SQUARE_WIDTH * margin)
        for axis in "xy"
    }
    gridded = (
        filter_finite_points(points)
        .select("x", "y")
        .distinct()
        .withColumns(square_cols)
    )
    numbered = number_rows(gridded, [*_SQUARE, "x", "y"], "place", start=0)
    spark = points.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    points_per_core = max(1, numbered.count() // n_cores)
    tiled = numbered.selectExpr(
        f"place div {min(tile_points, points_per_core)} AS tile",
        "*",
        f"{_UNREACHED} AS hops",
        "'' AS label",
        f"tile % {_BUCKETS} AS bucket",
    )
    tile_index = materialize_as_table(
        tiled.select(*_SQUARE, "tile", "bucket").distinct()
    )
    state_dir = create_scratch_dir(spark, "search")
    append_batch(tiled.drop("place", *_SQUARE), state_dir, 0)

    frontier = sources.select("x", "y", F.lit(0).alias("hops"), "label")
    for iteration in count(1):
        frontier = materialize_as_table(
            reduce_to_skyline(frontier, margin, "hops", "label")
        )
        active_tiles = tile_index.join(
            _get_reached_squares(frontier, margin), _SQUARE, "left_semi"
        )
        active_tiles = materialize_as_table(
            active_tiles.select("tile", "bucket").distinct()
        )
        buckets, n_tiles = active_tiles.agg(
            F.collect_set("bucket"), F.count("*")
        ).first()
        if not buckets:
            break
        state = _select_best_labels(
            read_buckets(spark, state_dir, _STATE_SCHEMA, buckets)
        )
        next_state = _step(
            state.join(active_tiles, "tile", "left_semi"), frontier, margin
        )
        # An explicit partition count stops AQE from coalescing small tiles into one task.
        tiles = next_state.repartition(max(n_tiles, n_cores), "tile").groupBy("tile")
        frontier = materialize_as_table(
            tiles.applyInArrow(lambda tile: _search_tile(tile, margin), _STATE_SCHEMA)
        )
        append_batch(frontier, state_dir, iteration)
    reached = read_buckets(spark, state_dir, _STATE_SCHEMA).filter(
        F.col("hops") < _UNREACHED
    )
    return _select_best_labels(reached).drop("tile", "bucket")


def _select_best_labels(rows: DataFrame, *extra_cols: str) -> DataFrame:
    best = F.min(F.struct("hops", "label", *extra_cols)).alias("best")
    by_point = rows.groupBy("tile", "x", "y", "bucket")
    return by_point.agg(best).select("tile", "x", "y", "best.*", "bucket")


def _get_reached_squares(points: DataFrame, margin: float) -> DataFrame:
    for axis in "xy":
        bounds = (
            grid_cell(F.col(axis) + offset, _SQUARE_WIDTH * margin)
            for offset in (-margin, margin)
        )
        points = points.withColumn(
            f"square_{axis}", F.explode(F.array_distinct(F.array(*bounds)))
        )
    return points.select(_SQUARE).distinct()


def _step(state: DataFrame, frontier: DataFrame, margin: float) -> DataFrame:
    """Expand the frontier by one hop, keeping the smallest ``(hops, label)`` for each point."""
    candidates = proximity_join(state.drop("hops", "label"), frontier, margin).drop(
        "near_x", "near_y"
    )
    candidates = candidates.withColumns(
        {"hops": F.col("hops") + 1, "improved": F.lit(True)}
    )
    return _select_best_labels(
        state.withColumn("improved", F.lit(False)).unionByName(candidates), "improved"
    )


def _search_tile(tile: pa.Table, margin: float) -> pa.Table:
    """Run Dijkstra's algorithm within a tile, starting from its ``improved`` points.

    Returns the starting points and all points updated by the search. Points with the same hop
    count and label are expanded together as one frontier.
    """
    columns = tile.to_pydict()
    x, y, hops, label, improved = (
        columns[c] for c in ("x", "y", "hops", "label", "improved")
    )
    unsettled = defaultdict(list)
    frontiers = defaultdict(lambda: defaultdict(list))
    for i in range(tile.num_rows):
        cell = (x[i] // margin, y[i] // margin)
        unsettled[cell].append(i)
        if improved[i]:
            frontiers[hops[i], label[i]][cell].append((x[i], y[i]))

    queue = sorted(frontiers)
    while queue:
        current_hops, current_label = heapq.heappop(queue)
        candidate = (current_hops + 1, current_label)
        for (cell_x, cell_y), cell_points in frontiers.pop(
            (current_hops, current_label)
        ).items():
            skyline = _find_skyline_points(cell_points)
            for cell in product(
                {cell_x - 1, cell_x, cell_x + 1}, {cell_y - 1, cell_y, cell_y + 1}
            ):
                # Candidates come in ascending order, so a point this one can't improve is settled.
                for j in [
                    j
                    for j in unsettled.pop(cell, ())
                    if candidate < (hops[j], label[j])
                ]:
                    if not any(
                        abs(px - x[j]) < margin and abs(py - y[j]) < margin
                        for px, py in skyline
                    ):
                        unsettled[cell].append(j)
                        continue
                    hops[j], label[j], improved[j] = *candidate, True
                    if candidate not in frontiers:
                        heapq.heappush(queue, candidate)
                    frontiers[candidate][cell].append((x[j], y[j]))
    return pa.table(columns, tile.schema).filter(improved).drop("improved")


def _find_skyline_points(points: list[tuple[float, float]]) -> set[tuple[float, float]]:
    """Return the points of a cell that are non-dominated towards at least one of its corners."""
    skyline, points = set(), sorted(points)
    for sweep in (points, reversed(points)):
        min_y, max_y = math.inf, -math.inf
        for x, y in sweep:
            if not min_y <= y <= max_y:
                skyline.add((x, y))
                min_y, max_y = min(min_y, y), max(max_y, y)
    return skyline
