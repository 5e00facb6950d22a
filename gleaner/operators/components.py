"""Connected components of graphs and proximity-based clustering of points."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.operators.layout import lookup_join
from gleaner.operators.proximity import (
    filter_finite_points,
    grid_cell,
    proximity_join,
    reduce_to_skyline,
)
from gleaner.storage import materialize, materialize_as_table

CHUNK_EDGES = 500_000


def connected_components(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with a representative node as its ``component``.

    Edges are undirected. Duplicate edges and self-loops are ignored.

    Applies randomised contraction (Bögeholz, Brand and Todor, ICDE 2020) until no edges remain.
    In each iteration, every task finds local components in chunks of ``chunk_edges`` edges, and
    each node merges into the lowest-hash node reachable in any chunk. The number of iterations is
    logarithmic in the graph size, even for long chains, and high-degree nodes cost only a partial
    aggregation.
    """
    edges = materialize(_deduplicate_edges(edges))
    contractions = []
    while not contractions or not edges.isEmpty():
        representatives = materialize_as_table(
            _choose_representatives(edges, len(contractions), chunk_edges)
        )
        contractions.append(representatives)
        for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
            joined = edges.join(
                representatives.withColumnRenamed("node", endpoint), endpoint
            )
            edges = joined.select(other_endpoint, F.col("leader").alias(endpoint))
        edges = materialize_as_table(_deduplicate_edges(edges))

    labels = contractions.pop().toDF("node", "component")
    for representatives in reversed(contractions):
        labelled_nodes = representatives.join(
            labels.toDF("leader", "component"), "leader", "left"
        )
        component = F.coalesce("component", "leader").alias("component")
        labels = materialize_as_table(labelled_nodes.select("node", component))
    return labels


def find_component_roots(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's component, given a local ``2 x n`` edge array.

    Repeatedly attaches roots to lower roots and compresses paths until no edge spans two trees.
    """
    parents = np.arange(n_nodes)
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parents


def cluster_points(points: DataFrame, id_col: str, margin: float) -> DataFrame:
    """Add a ``component`` label shared by points transitively connected within ``margin``.

    Graph nodes are grid cells narrower than the margin, so all points in a cell are neighbours.
    Only each cell's skyline points are compared, which avoids pair explosion in dense regions.
    """
    # Dividing by a power of two is exact, so a cell is never wider than this.
    cell_width = 2.0 ** (math.ceil(math.log2(margin)) - 1)
    cell = F.struct(
        grid_cell(F.col("x"), cell_width), grid_cell(F.col("y"), cell_width)
    )
    points = points.withColumn("cell", cell)
    cells = (
        filter_finite_points(points).groupBy("cell").agg(F.min(id_col).alias("node"))
    )
    points = materialize(lookup_join(points, cells, "cell", "left").drop("cell"))

    skylines = reduce_to_skyline(points, margin, "node")
    edges = proximity_join(
        skylines.toDF("a", "x", "y"), skylines.toDF("b", "x", "y"), margin
    )
    return (
        points.join(connected_components(edges), "node", "left")
        .withColumn("component", F.coalesce("component", "node", id_col))
        .drop("node")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_representatives(edges: DataFrame, salt: int, chunk_edges: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            for start in range(0, len(batch), chunk_edges):
                chunk.append(batch.slice(start, chunk_edges))
                if sum(map(len, chunk)) >= chunk_edges:
                    yield _find_chunk_representatives(pa.concat_batches(chunk))
                    chunk = []
        if chunk:
            yield _find_chunk_representatives(pa.concat_batches(chunk))

    def salted_hash(col_name: str) -> Column:
        return F.xxhash64(F.lit(salt), col_name).alias(f"{col_name}_hash")

    return (
        edges.select("a", "b", salted_hash("a"), salted_hash("b"))
        .mapInArrow(contract_partition, edges.toDF("node", "leader").schema)
        .groupBy("node")
        .agg(F.min_by("leader", salted_hash("leader")).alias("leader"))
    )


def _find_chunk_representatives(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = pa.concat_arrays([edges["a"], edges["b"]])
    hashes = pa.concat_arrays([edges["a_hash"], edges["b_hash"]])
    nodes = endpoints.take(pc.sort_indices(hashes)).unique()
    roots = find_component_roots(
        len(nodes), pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    )
    return pa.record_batch({"node": nodes, "leader": nodes.take(roots)})
