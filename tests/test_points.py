"""Test spatial joins, clustering and searches against brute-force pairwise comparison."""

import math
import random
import re
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from gleaner.operators import propagation, street_art
from gleaner.operators.components import connected_components, cluster_points
from gleaner.operators.neighbour_totals import aggregate_neighbours
from gleaner.operators.propagation import propagate_labels
from gleaner.operators.proximity import (
    proximity_join,
    proximity_join_rows,
    find_nearest,
    reduce_to_skyline,
)
from tests.support import assert_same_rows, collect_sorted_rows

EXTREME_POINTS = [
    (1e300, -1e300),
    (1e18, 1e18),
    (1e18 + 128, 1e18),
    (math.inf, 0.0),
    (math.nan, 0.0),
]


def random_points(seed, n, extent):
    """Generate points around the origin, snapping half to a grid for boundary cases and duplicates."""
    rng = random.Random(seed)
    points = [
        (rng.uniform(-extent, extent), rng.uniform(-extent, extent)) for _ in range(n)
    ]
    return points[::2] + [(x // 2.5 * 2.5, y // 2.5 * 2.5) for x, y in points[1::2]]


def table(spark, points, id_column="id"):
    rows = [(i, *point) for i, point in enumerate(points)]
    return spark.createDataFrame(rows, f"{id_column} bigint, x double, y double")


def is_near(a, b, margin):
    return abs(a[0] - b[0]) < margin and abs(a[1] - b[1]) < margin


def all_near_pairs(left, right, margin):
    return [
        (i, j)
        for i, a in enumerate(left)
        for j, b in enumerate(right)
        if is_near(a, b, margin)
    ]


def group_by_label(node_labels):
    groups = defaultdict(list)
    for node, label in node_labels:
        groups[label].append(node)
    return sorted(map(sorted, groups.values()))


def expected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return group_by_label(labels.items())


def assert_estimates_do_not_compound(df):
    """Assert that the plan's size estimate is bounded, as compounding would stall long searches."""
    estimate = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert len(str(estimate)) < 40


@pytest.mark.parametrize("margin", [2.5, 10.0])
def test_proximity_join_returns_each_matching_pair_once(spark, margin):
    left = random_points(1, 200, 40) + EXTREME_POINTS
    right = random_points(2, 300, 40) + EXTREME_POINTS + [(0.0, -0.0)] * 90
    probes = table(spark, left, "a")
    targets = table(spark, right, "b")
    expected = all_near_pairs(left, right, margin)
    assert (
        collect_sorted_rows(proximity_join(probes, targets, margin).select("a", "b"))
        == expected
    )
    assert (
        collect_sorted_rows(
            proximity_join(probes, targets, margin, sparse=True).select("a", "b")
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            proximity_join_rows(probes, "a", targets, "b", margin).select("a", "b")
        )
        == expected
    )


def test_proximity_join_requires_positive_margin(spark):
    with pytest.raises(ValueError, match="positive"):
        proximity_join(table(spark, []), table(spark, []), 0.0)


def test_skyline_reduces_points_and_preserves_proximity_matches(spark):
    dense_points = random_points(1, 3000, 8)
    probes = random_points(2, 1500, 21)
    skyline = reduce_to_skyline(
        table(spark, dense_points).withColumn("label", F.col("id") % 3), 10.0, "label"
    )
    assert skyline.count() < len(dense_points) / 8
    matches = (
        proximity_join(table(spark, probes), skyline, 10.0)
        .select("id", "label")
        .distinct()
    )
    assert set(collect_sorted_rows(matches)) == {
        (i, j % 3) for i, j in all_near_pairs(probes, dense_points, 10.0)
    }


def test_profile_quarters_handles_duplicates_null_quarters_and_missing_coordinates(
    spark,
):
    address_rows = [(0.0, 0.0, "a")] * 2 + [
        (-0.0, 0.0, None),
        (11.0, 0.0, "b"),
        (90.0, 0.0, None),
    ]
    address_rows += [(None, 0.0, "a"), (math.nan, 0.0, "c")]
    artwork_rows = [(1.0, 0.0, 1900)] * 2 + [
        (-9.0, 9.0, 2000),
        (0.0, 1.0, None),
        (None, 0.0, 1800),
    ]
    addresses = spark.createDataFrame(
        address_rows, "x double, y double, quarter string"
    )
    artworks = spark.createDataFrame(artwork_rows, "x double, y double, bouwjaar int")
    artwork_stats = (4, 1900, 1900.0, 2000)
    empty_stats = (0, None, None, None)
    expected = [
        (None, 2, 1, *artwork_stats),
        ("a", 3, 2, *artwork_stats),
        ("b", 1, 0, *empty_stats),
        ("c", 1, 0, *empty_stats),
    ]
    assert (
        collect_sorted_rows(street_art.profile_quarters(artworks, addresses))
        == expected
    )
    expected_without_artworks = [
        (quarter, n, 0, *empty_stats) for quarter, n, *_ in expected
    ]
    assert (
        collect_sorted_rows(street_art.profile_quarters(artworks.limit(0), addresses))
        == expected_without_artworks
    )
    assert (
        collect_sorted_rows(street_art.profile_quarters(artworks, addresses.limit(0)))
        == []
    )


def test_find_nearest_in_dense_and_sparse_regions(spark):
    targets = random_points(1, 900, 4) + random_points(2, 30, 600) + [(5250.0, 0.0)]
    probes = set(
        random_points(3, 100, 6)
        + random_points(4, 100, 900)
        + [(1.25, 1.25), (5000.0, 0.0)]
    )
    expected = []
    for x, y in probes:
        offsets = ((x - a, y - b) for a, b in targets)
        nearest = min(
            (math.sqrt(dx * dx + dy * dy), i) for i, (dx, dy) in enumerate(offsets)
        )
        expected += [(x, y, *nearest)] if nearest[0] < 250 else []
    assert_same_rows(
        collect_sorted_rows(
            find_nearest(table(spark, probes), table(spark, targets), 250.0)
        ),
        expected,
    )


def test_nearest_addresses_with_ties_nulls_and_duplicate_ids(spark):
    address_rows = [
        (1, "b", "q", -3.0, 0.0),
        (1, "a", None, 3.0, 0.0),
        (2, "a", "q", 3.0, 0.0),
    ]
    address_rows += [
        (None, None, None, 1000.0, 0.0),
        (3, "c", "q", 1000.0, 0.0),
        (4, "d", "q", None, 0.0),
    ]
    address_rows += [(5, "e", "q", 2100.0, 0.0)] * 2
    artwork_rows = [
        (1, 0.0, 0.0),
        (1, -0.0, 0.0),
        (2, 1001.0, 0.0),
        (None, 2000.0, 0.0),
    ]
    artwork_rows += [(3, 2350.0, 0.0), (4, None, 0.0), (5, math.nan, 0.0)]
    schema = "address_id long, street string, quarter string, x double, y double"
    addresses = spark.createDataFrame(address_rows, schema)
    artworks = spark.createDataFrame(
        artwork_rows, "artwork_id long, x double, y double"
    )
    unmatched = [
        (artwork_id, None, None, None, None) for artwork_id, _, _ in artwork_rows
    ]
    matched = [(1, 1, "a", None, 3.0)] * 2 + [
        (2, None, None, None, 1.0),
        (None, 5, "e", "q", 100.0),
    ]
    for tables, expected in [
        ((artworks, addresses), matched + unmatched[4:]),
        ((artworks, addresses.limit(0)), unmatched),
        ((artworks.limit(0), addresses), []),
    ]:
        assert_same_rows(
            collect_sorted_rows(street_art.find_nearest_addresses(*tables)), expected
        )


@pytest.mark.parametrize("chunk_edges", [40, 10_000])
def test_connected_components_of_chains_stars_and_loops(spark, chunk_edges):
    rng = random.Random(0)
    edge_rows = [(f"chain{i}", f"chain{i + 1}") for i in range(400)]
    edge_rows += [("hub", f"spoke{i}") for i in range(300)] + [
        ("hub", "spoke0"),
        ("spoke0", "hub"),
    ]
    edge_rows += [tuple(f"n{i}" for i in rng.sample(range(300), 2)) for _ in range(170)]
    edges = spark.createDataFrame(
        [*edge_rows, ("alone", "alone")], "a string, b string"
    )
    components = connected_components(edges, chunk_edges)
    nodes = {node for edge in edge_rows for node in edge}
    assert group_by_label(collect_sorted_rows(components)) == expected_components(
        nodes, edge_rows
    )
    assert_estimates_do_not_compound(components)


@pytest.mark.parametrize("margin", [4.0, 5.0])
def test_cluster_points_matches_brute_force_components(spark, margin):
    points = random_points(1, 400, 50) + random_points(2, 150, 2) + EXTREME_POINTS * 2
    actual = collect_sorted_rows(
        cluster_points(table(spark, points), "id", margin).select("id", "component")
    )
    edges = all_near_pairs(points, points, margin)
    assert group_by_label(actual) == expected_components(range(len(points)), edges)


def test_aggregate_neighbours_in_dense_regions_and_at_margin_boundaries(spark):
    left = random_points(1, 300, 4) + random_points(2, 60, 50) + EXTREME_POINTS
    right = random_points(3, 400, 4) + random_points(4, 90, 50) + EXTREME_POINTS
    extra_columns = {
        "n": F.col("id") + 1,
        "label": F.expr("if(id % 40 < 2, string(id % 2), NULL)"),
    }
    expected = []
    for is_left, probes, targets in ((True, left, right), (False, right, left)):
        for (i, point), margin in product(enumerate(probes), (2.5, 5.0, 20.0)):
            if neighbour_ids := [
                j for j, target in enumerate(targets) if is_near(point, target, margin)
            ]:
                label = str(i % 2) if i % 40 < 2 else None
                has_mixed_labels = {0, 1} <= {j % 40 for j in neighbour_ids}
                expected.append(
                    (
                        is_left,
                        i + 1,
                        label,
                        margin,
                        sum(neighbour_ids) + len(neighbour_ids),
                        has_mixed_labels,
                    )
                )
    tables = (
        table(spark, points).withColumns(extra_columns) for points in (left, right)
    )
    assert_same_rows(
        collect_sorted_rows(aggregate_neighbours(*tables, [5.0, 2.5, 20.0])), expected
    )


def test_propagation_step_reads_only_frontier_tiles(spark, monkeypatch):
    chain = [(4.0 * i, 0.0) for i in range(1, 200)]
    unreachable_points = random_points(1, 900, 500)
    points = table(spark, chain + [(x, y + 10_000) for x, y in unreachable_points])
    original_step, tiles_read = propagation._step, []

    def spy_step(state, *args):
        tiles_read.append(set(re.findall(r"/bucket=\d+", str(state.inputFiles()))))
        return original_step(state, *args)

    monkeypatch.setattr(propagation, "_step", spy_step)
    source = table(spark, [(0.0, 0.0)]).withColumn("label", F.lit("a"))
    assert propagate_labels(source, points, 5.0, tile_points=100).count() == len(chain)
    assert {len(tiles) for tiles in tiles_read} == {1, 2}


def test_small_input_creates_at_least_one_tile_per_core(spark, monkeypatch):
    n_cores = spark.sparkContext.defaultParallelism
    original_step = propagation._step
    tiles = set()
    source_points = [(100.0 * i, 0.0) for i in range(2 * n_cores + 1)]

    def spy_step(state, *args):
        tiles.update(row.tile for row in state.collect())
        return original_step(state, *args)

    monkeypatch.setattr(propagation, "_step", spy_step)
    sources = table(spark, source_points).withColumn("label", F.lit("a"))
    reached = propagate_labels(
        sources, table(spark, [(x, 1.0) for x, _ in source_points]), 5.0
    )
    assert_same_rows(
        collect_sorted_rows(reached), [(x, 1.0, 1, "a") for x, _ in source_points]
    )
    assert len(tiles) >= n_cores


@pytest.mark.parametrize(
    "tile_points", [10_000, 120], ids=["loose bound", "tight bound"]
)
def test_propagation_prefers_fewest_hops_then_smallest_label(spark, tile_points):
    points = random_points(1, 500, 42) + [(42.0 + 4 * i, 0.0) for i in range(200)]
    source_rows = [
        (*point, label) for point, label in zip(random_points(2, 6, 42), "fedcba")
    ]
    source_rows += [(100.0, 1.0, "west"), (500.0, 1.0, "east")]

    expected, frontier, unvisited = [], source_rows, set(points)
    for hops in range(1, len(points)):
        candidate_labels = {
            p: [s[2] for s in frontier if is_near(p, s, 5.0)] for p in unvisited
        }
        frontier = [
            (*point, min(labels))
            for point, labels in candidate_labels.items()
            if labels
        ]
        expected += [(x, y, hops, label) for x, y, label in frontier]
        unvisited -= {row[:2] for row in frontier}

    sources = spark.createDataFrame(source_rows, "x double, y double, label string")
    reached = propagate_labels(sources, table(spark, points), 5.0, tile_points)
    assert_same_rows(collect_sorted_rows(reached), expected)
    assert_estimates_do_not_compound(reached)
