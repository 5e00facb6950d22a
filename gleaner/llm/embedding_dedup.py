"""Deduplicate embeddings by cosine similarity, keeping one vector per group.

Spherical k-means, fitted on a bounded sample, assigns each vector a primary cell, and vectors are
compared within cells by blocked matrix multiplication. A vector is also replicated to every cell
whose boundary is within half the match distance. If two matching vectors are in different cells,
at least one is that close to the boundary between them, so no match is missed regardless of
clustering quality. Large cells are split into blocks, and block pairs are distributed across tasks.

Dense clusters need no pairwise comparisons. Identical vectors are deduplicated first. Vectors
within half the match angle of their centroid, a cell's *core*, all match each other, so they are
counted instead of compared.

A vector matches nothing if it or its label is null, if it is empty or zero, or if it has a null or
non-finite element. Vectors of different dimensions never match. Every row counts as a vector, even
if its id is null or duplicated. Other columns are ignored, and empty input produces empty output.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.llm.batches import (
    Batches,
    lengths_to_bounds,
    bounds_to_run_ids,
    concat_ranges,
    run_bounds,
    rebatch_by_key,
)
from gleaner.operators.components import connected_components, find_component_roots
from gleaner.operators.layout import lookup_join, repartition_if_needed
from gleaner.storage import materialize_and_release

THRESHOLD = 0.98
SAMPLE_VALUES = 8_000_000
BLOCK_ROWS = 1_024

_SAMPLE_ROWS_PER_CELL = 16
_ITERATIONS = 8
_PRODUCTS_AT_ONCE = 1 << 21
_ROUNDING = 1e-6


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    within: str | None = None,
    sample_values: int = SAMPLE_VALUES,
    block_rows: int = BLOCK_ROWS,
    border_share: float = 1.0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    ``vectors`` must have ``vec_id`` and ``embedding`` columns. Two rows match if their cosine
    similarity, in double precision, is at least ``threshold`` and they have the same value in the
    optional label column ``within``. ``component_id`` is the smallest id in the row's connected
    component, and ``kept`` is true if that is the row's own id. Centroids are fitted on a sample of
    up to ``sample_values`` vector elements. That limit and ``block_rows`` affect only performance.

    A ``border_share`` below 1 narrows the margin in which vectors are replicated to other cells.
    This is much cheaper but may miss matches, although in high dimensions few pairs are
    perpendicular to a cell boundary.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    label = (F.col(within) if within else F.lit(0)).alias("label")
    is_valid = (
        F.col("label").isNotNull()
        & F.forall("embedding", lambda value: F.abs(value) < math.inf)
        & F.exists("embedding", lambda value: value != 0)
    )
    digest_parts = (
        F.xxhash64(F.lit(part), "label", "embedding").alias(part)
        for part in ("high", "low")
    )
    hashed_vectors = vectors.select("vec_id", "embedding", label).withColumn(
        "digest", F.when(is_valid, F.struct(*digest_parts))
    )
    points = materialize_and_release(
        hashed_vectors.filter(is_valid)
        .groupBy(
            "digest",
            "embedding",
            F.xxhash64("label", F.size("embedding")).alias("space"),
        )
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("point", F.monotonically_increasing_id())
    )

    match_distance = math.sqrt(2 - 2 * threshold) + _ROUNDING
    centroids = _fit_centroids(points, sample_values, spacing=2 * match_distance)
    reach = border_share * match_distance / 2
    assigned_points = materialize_and_release(
        _assign_cells(points, centroids, threshold, reach)
    )
    tile_edges = _compare(_assign_tiles(assigned_points, block_rows), threshold)
    edges = materialize_and_release(
        tile_edges.unionByName(_build_core_edges(assigned_points))
    )
    components = connected_components(edges.selectExpr("point AS a", "root AS b"))
    members = (
        points.join(components.toDF("point", "component"), "point", "left")
        .join(
            edges.groupBy("point").agg(F.sum("n_links").alias("n_links")),
            "point",
            "left",
        )
        .select(
            "digest",
            "first_id",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "point").alias("component"),
        )
    )
    members = materialize_and_release(members)
    min_ids = members.groupBy("component").agg(F.min("first_id").alias("smallest_id"))
    component_id = F.coalesce("smallest_id", "vec_id")
    return hashed_vectors.join(
        lookup_join(members, min_ids, "component"), "digest", "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _fit_centroids(points: DataFrame, sample_values: int, spacing: float) -> np.ndarray:
    """Fit roughly ``sqrt(n_points)`` centroids, which balances assignment and comparison costs."""
    n_points, n_dims = points.agg(
        F.count("*"), F.ceil(F.avg(F.size("embedding")))
    ).first()
    if not n_points:
        return np.ones((1, 1))
    n_rows = max(
        1, min(math.isqrt(n_points) * _SAMPLE_ROWS_PER_CELL, sample_values // n_dims)
    )
    sample = points.orderBy("digest").select("embedding").limit(n_rows).toArrow()
    sample = _to_unit_vectors(sample["embedding"].combine_chunks(), n_dims)
    centroids = sample[::_SAMPLE_ROWS_PER_CELL]
    chunks = np.array_split(
        sample, math.ceil(len(sample) * len(centroids) / _PRODUCTS_AT_ONCE)
    )
    for _ in range(_ITERATIONS):
        centroids = _prune_close_centroids(centroids, spacing)
        sums = np.zeros_like(centroids)
        for chunk in chunks:
            np.add.at(sums, (chunk @ centroids.T).argmax(axis=1), chunk)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _assign_cells(
    points: DataFrame, centroids: np.ndarray, threshold: float, reach: float
) -> DataFrame:
    """Add each point's primary cell (``home``), its ``in_core`` flag and all assigned ``cells``."""
    core_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING
    broadcast_centroids = points.sparkSession.sparkContext.broadcast(centroids)

    def assign_batches(batches: Batches) -> Batches:
        centres = broadcast_centroids.value
        squared_norms = (centres**2).sum(axis=1)
        chunk_rows = max(1, _PRODUCTS_AT_ONCE // len(centres))
        for chunk in (
            batch.slice(start, chunk_rows)
            for batch in batches
            for start in range(0, len(batch), chunk_rows)
        ):
            similarities = (
                _to_unit_vectors(chunk["embedding"], centres.shape[1]) @ centres.T
            )
            primary_cell = similarities.argmax(axis=1)
            max_similarity = similarities.max(axis=1)
            centroid_distances = np.sqrt(
                np.abs(
                    squared_norms[primary_cell, None]
                    + squared_norms
                    - 2 * centres[primary_cell] @ centres.T
                )
            )
            in_cell = (
                max_similarity[:, None] - similarities <= reach * centroid_distances
            )
            cells = pa.ListArray.from_arrays(
                lengths_to_bounds(in_cell.sum(axis=1)), np.nonzero(in_cell)[1]
            )
            yield (
                chunk.append_column("home", pa.array(primary_cell))
                .append_column("in_core", pa.array(max_similarity >= core_cosine))
                .append_column("cells", cells)
            )

    points = points.select("point", "space", "copies", "embedding")
    schema = f"{points.schema.toDDL()}, home long, in_core boolean, cells array<long>"
    return repartition_if_needed(points).mapInArrow(assign_batches, schema)


def _prune_close_centroids(centroids: np.ndarray, min_distance: float) -> np.ndarray:
    """Drop centroids close to an earlier one, to avoid replicating vectors across all of them."""
    keep_mask = np.ones(len(centroids), bool)
    for i, centroid in enumerate(centroids):
        if keep_mask[i]:
            keep_mask[i + 1 :] &= (
                centroids[i + 1 :] @ centroid < 1 - min_distance**2 / 2
            )
    return centroids[keep_mask]


def _build_core_edges(assigned_points: DataFrame) -> DataFrame:
    """Compute the result of ``_compare`` within each core, without pairwise comparisons."""
    core_points = assigned_points.filter("in_core")
    totals = core_points.groupBy("space", "home").agg(
        F.sum("copies").alias("total"), F.min("point").alias("root")
    )
    return lookup_join(core_points, totals, ["space", "home"]).selectExpr(
        "point", "total - copies AS n_links", "root"
    )


def _assign_tiles(assigned_points: DataFrame, block_rows: int) -> DataFrame:
    """Return one row for each point and ``tile`` it belongs to.

    A cell's blocks hold its core points, then its other primary points, then replicas from other
    cells. A tile pairs one block (``is_left``) with itself or a later block (``is_right``).
    Core-core and replica-replica pairs are skipped.
    """
    members = assigned_points.withColumn("cell", F.explode("cells"))
    is_replica = F.col("cell") != F.col("home")
    in_core = F.col("in_core") & ~is_replica
    categories = {
        "core": in_core,
        "own": ~in_core & ~is_replica,
        "visiting": is_replica,
    }
    block_counts = members.groupBy("space", "cell").agg(
        *(
            F.ceil(F.count_if(condition) / block_rows).alias(category)
            for category, condition in categories.items()
        )
    )
    (core_blocks, non_core_blocks, replica_blocks), salt = map(
        F.col, categories
    ), F.xxhash64("point")
    block = (
        F.when(in_core, F.pmod(salt, core_blocks))
        .when(is_replica, core_blocks + non_core_blocks + F.pmod(salt, replica_blocks))
        .otherwise(core_blocks + F.pmod(salt, non_core_blocks))
    )
    first_partner = F.when(in_core, core_blocks).otherwise(0)
    last_partner = (
        core_blocks
        + non_core_blocks
        + F.when(is_replica, 0).otherwise(replica_blocks)
        - 1
    )
    partner_blocks = F.when(
        first_partner <= last_partner, F.sequence(first_partner, last_partner)
    )
    block_pair = F.least("block", "partner"), F.greatest("block", "partner")
    return (
        members.join(materialize_and_release(block_counts), ["space", "cell"])
        .withColumns({"block": block, "partner": F.explode(partner_blocks)})
        .select(
            *("point", "copies", "embedding", "home", "cells", "cell"),
            F.xxhash64("space", "cell", *block_pair).alias("tile"),
            F.expr("block <= partner").alias("is_left"),
            F.expr("block >= partner").alias("is_right"),
        )
    )


def _compare(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return each matched point's count of matching rows and its component ``root``, per tile."""

    def compare_tiles(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "tile", BLOCK_ROWS):
            copies = batch["copies"].to_numpy()
            n_links = np.zeros_like(copies)
            roots = np.arange(len(batch))
            for start, stop in pairwise(run_bounds(batch["tile"].to_numpy())):
                edges = _find_tile_edges(batch.slice(start, stop - start), threshold)
                np.add.at(n_links, start + edges, copies[start + edges[::-1]])
                roots[start:stop] = start + find_component_roots(stop - start, edges)
            columns = {
                "point": batch["point"],
                "n_links": n_links,
                "root": batch["point"].take(roots),
            }
            yield pa.record_batch(columns).filter(n_links > 0)

    by_tile = tiles.repartition("tile").sortWithinPartitions("tile")
    return by_tile.mapInArrow(compare_tiles, "point long, n_links long, root long")


def _find_tile_edges(tile: pa.RecordBatch, threshold: float) -> np.ndarray:
    """Return the matching row pairs in a tile, excluding those reported by another tile."""
    vectors = _scale_embeddings(tile["embedding"])[0].reshape(len(tile), -1)
    norms = np.linalg.norm(vectors, axis=1)
    left, right = (np.flatnonzero(tile[side]) for side in ("is_left", "is_right"))
    is_match = (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        >= threshold
    )
    src, dst = np.nonzero(
        np.triu(is_match, 1) if np.array_equal(left, right) else is_match
    )
    src, dst = left[src], right[dst]

    # If both vectors are replicated to each other's primary cell, the lower cell id emits the edge.
    dst_primary_cell = tile["home"].to_numpy()[dst]
    is_duplicate = dst_primary_cell < tile["cell"][0].as_py()
    if is_duplicate.any():
        row_indices = bounds_to_run_ids(
            lengths_to_bounds(tile["cells"].value_lengths().to_numpy())
        )
        cell_row_keys = tile["cells"].flatten().to_numpy() * len(tile) + row_indices
        is_duplicate &= np.isin(dst_primary_cell * len(tile) + src, cell_row_keys)
    return np.stack([src, dst])[:, ~is_duplicate]


def _scale_embeddings(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened, scaled embeddings as doubles, with per-vector offsets.

    Each vector is scaled by a power of two, which is exact, to avoid overflow and underflow when
    its values are squared.
    """
    values = embeddings.flatten().cast(pa.float64()).to_numpy()
    bounds = lengths_to_bounds(embeddings.value_lengths().to_numpy())
    _, exponent = np.frexp(np.maximum.reduceat(np.abs(values), bounds[:-1]))
    return np.ldexp(values, -np.repeat(exponent, np.diff(bounds))), bounds


def _to_unit_vectors(embeddings: pa.Array, n_dims: int) -> np.ndarray:
    """L2-normalize, then pad or truncate to ``n_dims``. Truncation never increases distances."""
    values, bounds = _scale_embeddings(embeddings)
    values /= np.sqrt(np.add.reduceat(values**2, bounds[:-1]))[
        bounds_to_run_ids(bounds)
    ]
    truncated_lengths = np.minimum(np.diff(bounds), n_dims)
    vectors = np.zeros((len(truncated_lengths), n_dims))
    vectors[np.arange(n_dims) < truncated_lengths[:, None]] = values[
        concat_ranges(bounds[:-1], truncated_lengths)
    ]
    return vectors
