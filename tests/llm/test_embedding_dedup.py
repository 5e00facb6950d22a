"""Test near-duplicate vector detection against all-pairs cosine similarity."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gleaner.llm import embedding_dedup
from gleaner.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.brute_force import min_connected_ids
from tests.support import assert_same_rows, collect_sorted_rows

SCHEMA = "vec_id long, embedding array<float>, label int"
ONES = [1.0] * 5
EDGE_CASE_VECTORS = [
    *(
        (-1, v, 0)
        for v in (None, [], [0.0] * 5, [1.0, None], [math.nan] * 5, [math.inf] * 5) * 2
    ),
    *((-2, ONES, None), (-3, ONES, None)),
    *((None, ONES, 7), (-4, ONES, 7), (-4, ONES, 7), (-5, [2.0**100] * 5, 7)),
    *(
        (-6, ONES[:3], 7),
        (-7, [1.0, 1.0, 1.125], 7),
        (-8, ONES * 3, 7),
        (None, ONES, 8),
    ),
]


def expected_links(rows: list[tuple]) -> list[tuple]:
    vector_groups = {}
    for i, (_, vector, label) in enumerate(rows):
        values = np.array(vector or [], float)
        if label is not None and np.isfinite(values).all() and values.any():
            vector_groups.setdefault((label, len(values)), {})[i] = (
                values / np.linalg.norm(values)
            )
    edges = []
    for group in vector_groups.values():
        indices = np.array(list(group))
        unit_vectors = np.array(list(group.values()))
        edges += indices[
            np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.98, 1))
        ].tolist()
    ids = [row[0] for row in rows]
    degrees = np.bincount(np.ravel(edges).astype(int), minlength=len(rows))
    return [
        (i, n, min_id, i == min_id)
        for i, n, min_id in zip(ids, degrees, min_connected_ids(ids, edges))
    ]


@pytest.mark.parametrize("block_rows", [16, 1024])
def test_finds_each_pair_once_across_cells_and_blocks(spark, block_rows):
    rng = np.random.default_rng(0)
    cluster = rng.normal(size=5) + rng.normal(size=(300, 5)) * 0.12
    vectors = np.vstack(
        [rng.normal(size=(1500, 5)), cluster, cluster[:3].repeat(40, axis=0)]
    )
    rows = [
        (i, v, i % 2) for i, v in enumerate(vectors.astype(np.float32).tolist())
    ] + EDGE_CASE_VECTORS
    conflicting_columns = dict.fromkeys(
        ["digest", "point", "n_links", "kept", "component"], F.lit("x")
    )
    df = spark.createDataFrame(rows, SCHEMA).withColumns(conflicting_columns)
    result = find_near_duplicate_vectors(df, within="label", block_rows=block_rows)
    assert_same_rows(collect_sorted_rows(result), expected_links(rows))


def test_counts_dense_cluster_without_pairwise_comparisons(spark, monkeypatch):
    rng = np.random.default_rng(0)
    original_compare = embedding_dedup._compare
    tile_counts = []
    vectors = 1 + rng.normal(size=(3000, 8)) * 0.01
    df = spark.createDataFrame(
        [(i, v, 0) for i, v in enumerate(vectors.tolist())], SCHEMA
    )

    def spy_compare(tiles, threshold):
        tile_counts.append(tiles.count())
        return original_compare(tiles, threshold)

    monkeypatch.setattr(embedding_dedup, "_compare", spy_compare)
    assert collect_sorted_rows(find_near_duplicate_vectors(df)) == [
        (i, 2999, 0, i == 0) for i in range(3000)
    ]
    assert tile_counts == [0]


def test_small_border_share_keeps_high_recall_in_high_dimensions(spark):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(1000, 64)).repeat(2, axis=0)
        + rng.normal(size=(2000, 64)) * 0.13
    )
    rows = [(i, v, 0) for i, v in enumerate(vectors.astype(np.float32).tolist())]
    result = find_near_duplicate_vectors(
        spark.createDataFrame(rows, SCHEMA), border_share=0.3
    )
    n_actual, n_expected = (
        sum(row[1] for row in r)
        for r in (collect_sorted_rows(result), expected_links(rows))
    )
    assert 0.99 * n_expected <= n_actual <= n_expected and n_expected > 1000


def test_handles_empty_input(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    )
