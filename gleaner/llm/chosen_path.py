"""Generate small candidate groups of similar sets using only their MinHash signatures.

Implements the chosen-path join of Christiani, Pagh and Sivertsen (ICDE 2018). In each of several
independent trees, sets branch on the MinHash values at coordinates selected by each node, so
similar sets tend to follow the same path. Small nodes use all-pairs comparison. Members of an
oversized node are compared with its medoid and within random blocks, and then branch further.

A dense cluster of near-duplicates would follow its medoid for hundreds of levels, with only a few
sets diverging at each. That path is compressed into one step: each set is assigned directly to the
nodes where it first diverges. All trees are therefore processed in a few passes, and the block size
bounds the memory needed per task.

This connects most of an oversized node cheaply, but many of its pairs are never compared.
``crowds`` therefore returns all members of oversized nodes for the exact join in ``crowd_join``.
"""

import math
from collections.abc import Callable
from functools import reduce
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.llm.batches import (
    Batches,
    to_binary_array,
    flat_bytes,
    bounds_to_run_ids,
    run_bounds,
    rebatch_by_key,
)
from gleaner.llm.words import mix64
from gleaner.operators.components import find_component_roots
from gleaner.operators.layout import lookup_join
from gleaner.storage import materialize_and_release

_TOKEN_DTYPE = np.dtype("<u2")
_MIN_COORDINATES = 128
_DEVIATIONS = 5
_BRANCHES = 2
# A set takes one extra block slot per this many elements, which bounds the text size of a block.
_ELEMENTS_PER_SLOT = 20_000
_BATCH_ROWS = 5_000


class Forest(NamedTuple):
    """Parameters of the chosen-path search."""

    trees: int
    root_depth: (
        int  # Levels that every set descends before node sizes are first computed.
    )
    coordinates: int
    least_agreement: (
        int  # Minimum matching MinHash values for a pair to be compared exactly.
    )
    leaf_size: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, leaf_size: int) -> "Forest":
        """Size the forest to achieve ``recall`` for pairs with similarity equal to ``threshold``.

        At each level, a pair stays in the same node with probability equal to its similarity.
        The estimate allows for one level beyond the root.
        """
        if not (0 < threshold <= 1 and 0 < recall < 1 and leaf_size >= 2):
            raise ValueError(
                "Need 0 < threshold <= 1, 0 < recall < 1 and leaf_size >= 2"
            )
        depth = max((d for d in (2, 3) if threshold**d >= 0.5), default=1)
        miss_probability = 1 - threshold ** (depth + 1)
        num_trees = next(n for n in count(1) if miss_probability**n <= 1 - recall)
        num_hashes = max(_MIN_COORDINATES, num_trees * depth)
        stddev = math.sqrt(num_hashes * threshold * (1 - threshold))
        min_matches = int(num_hashes * threshold - _DEVIATIONS * stddev)
        return cls(num_trees, depth, num_hashes, min_matches, leaf_size)

    def signatures(self, hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Compute the MinHash signature of each run of 64-bit hashes, encoded as bytes."""
        non_empty = np.diff(bounds) > 0
        starts = bounds[:-1][non_empty]
        values = hashes.astype(np.uint32)
        factors = mix64(np.arange(self.coordinates)).astype(np.uint32) | 1
        minhashes = np.zeros((len(non_empty), self.coordinates), _TOKEN_DTYPE)
        minhashes[non_empty] = np.transpose(
            [np.minimum.reduceat(values * f, starts) for f in factors]
        )
        return to_binary_array(
            minhashes.ravel(), np.arange(len(bounds)) * self.coordinates
        )

    def tokens(self, batch: pa.RecordBatch) -> np.ndarray:
        return (
            flat_bytes(batch["signature"])[0]
            .view(_TOKEN_DTYPE)
            .reshape(-1, self.coordinates)
        )


def candidate_groups(sets: DataFrame, forest: Forest) -> DataFrame:
    """Return distinct (``group``, ``set_id``) rows that group potentially similar sets.

    ``sets`` must have ``set_id``, ``size`` and ``signature`` columns. Similar sets share a group
    or a cluster from ``crowds`` at the forest's recall. A group is at most a block plus a medoid.
    """
    members = _assign_root_nodes(sets, forest)
    signatures = sets.select("set_id", "signature")
    groups = []
    while not groups or not members.isEmpty():
        level_input = materialize_and_release(
            _drop_singleton_nodes(members, signatures, forest)
        )
        level_output = materialize_and_release(_process_tree_level(level_input, forest))
        groups.append(
            level_output.filter(F.col("group").isNotNull()).select("group", "set_id")
        )
        members = level_output.filter(F.col("node").isNotNull()).drop("group")
        # Only sets in oversized nodes branch, so the next level needs only their signatures.
        branching_sets = level_input.filter("blocks > 1").dropDuplicates(["set_id"])
        signatures = branching_sets.select("set_id", "signature")
    return reduce(DataFrame.union, groups).distinct()


def crowds(sets: DataFrame, forest: Forest) -> DataFrame:
    """Return distinct (``crowd``, ``set_id``) rows that cluster sets sharing an oversized node.

    The cluster ID, ``crowd``, is the ID of the node's representative: the member whose oversized
    nodes have the largest total size across all trees. Nodes that contain the same near-duplicates
    in different trees therefore usually merge into one cluster.
    """
    members = _assign_root_nodes(sets, forest)
    node_sizes = members.groupBy("node").agg(F.sum("places").alias("filled"))
    oversized_nodes = materialize_and_release(
        node_sizes.filter(F.col("filled") > forest.leaf_size)
    )
    scored_members = materialize_and_release(
        members.join(oversized_nodes, "node")
        .groupBy("set_id")
        .agg(F.sum("filled").alias("company"), F.collect_list("node").alias("nodes"))
        .select("set_id", "company", F.explode("nodes").alias("node"))
    )
    cluster_id = F.max(F.struct("company", "set_id"))["set_id"]
    node_clusters = materialize_and_release(
        scored_members.groupBy("node").agg(cluster_id.alias("crowd"))
    )
    return (
        scored_members.join(node_clusters, "node").select("crowd", "set_id").distinct()
    )


def _assign_root_nodes(sets: DataFrame, forest: Forest) -> DataFrame:
    """Assign each set a root ``node`` in every tree, with its slot count in ``places``."""
    slots = F.least(
        1 + F.floor(F.col("size") / _ELEMENTS_PER_SLOT), F.lit(forest.leaf_size // 2)
    )
    band_bytes = forest.root_depth * _TOKEN_DTYPE.itemsize
    roots = (
        F.xxhash64(
            F.lit(tree), F.substring("signature", tree * band_bytes + 1, band_bytes)
        )
        for tree in range(forest.trees)
    )
    node = F.explode(F.array(*roots))
    return sets.select("set_id", slots.alias("places"), node.alias("node"))


def _drop_singleton_nodes(
    members: DataFrame, signatures: DataFrame, forest: Forest
) -> DataFrame:
    """Drop singleton nodes, adding each member's ``signature`` and its node's ``blocks`` count."""
    block_counts = (
        members.groupBy("node")
        .agg(
            F.count("*").alias("n"),
            F.ceil(F.sum("places") / forest.leaf_size).alias("blocks"),
        )
        .filter("n > 1")
        .drop("n")
    )
    return lookup_join(members, block_counts, "node").join(signatures, "set_id")


def _process_tree_level(members: DataFrame, forest: Forest) -> DataFrame:
    """Process one level of all trees. Each row assigns a set to a ``group`` or child ``node``."""

    def build_block_id(block_index: Column) -> Column:
        return F.xxhash64("node", block_index).alias("block")

    def map_blocks(
        df: DataFrame, func: Callable[..., Batches], schema: str
    ) -> DataFrame:
        def process_partition(batches: Batches) -> Batches:
            for batch in rebatch_by_key(batches, "block", _BATCH_ROWS):
                yield from func(batch, forest)

        sorted_df = df.repartition("block").sortWithinPartitions(
            "block", F.desc("is_centre")
        )
        return sorted_df.mapInArrow(process_partition, schema)

    block_id = build_block_id(F.pmod(F.xxhash64("node", "set_id"), "blocks"))
    block_members = members.select("*", block_id, F.lit(False).alias("is_centre"))

    schema = "node long, blocks long, centrality double, set_id long, signature binary"
    medoids = (
        map_blocks(block_members.filter("blocks > 1"), _select_medoids, schema)
        .groupBy("node", "blocks")
        .agg(F.max(F.struct("centrality", "set_id", "signature")).alias("centre"))
        .withColumn("number", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "node",
            "blocks",
            "centre.set_id",
            "centre.signature",
            build_block_id(F.col("number")),
        )
        .withColumns({"is_centre": F.lit(True), "places": F.lit(0)})
    )
    schema = "set_id long, places long, node long, group long"
    return map_blocks(block_members.unionByName(medoids), _compare_and_branch, schema)


def _select_medoids(blocks: pa.RecordBatch, forest: Forest) -> Batches:
    """Select each block's medoid: the set with the highest mean similarity to the block's sets."""
    minhashes = forest.tokens(blocks)
    bounds = run_bounds(blocks["block"].to_numpy())
    medoid_indices, centrality = [], []
    for start, stop in pairwise(bounds):
        similarity = (minhashes[start:stop, None] == minhashes[start:stop]).mean(
            axis=(1, 2)
        )
        medoid_indices.append(start + similarity.argmax())
        centrality.append(similarity.max())
    medoids = blocks.select(["node", "blocks", "set_id", "signature"]).take(
        medoid_indices
    )
    yield medoids.add_column(2, "centrality", pa.array(centrality))


def _compare_and_branch(blocks: pa.RecordBatch, forest: Forest) -> Batches:
    minhashes = forest.tokens(blocks)
    bounds = run_bounds(blocks["block"].to_numpy())
    block_idx = bounds_to_run_ids(bounds)

    def build_batch(rows: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
        defaults = dict.fromkeys(["node", "group"], pa.nulls(len(rows), pa.int64()))
        set_cols = {name: blocks[name].take(rows) for name in ("set_id", "places")}
        return pa.record_batch(
            set_cols | defaults | {k: v.view(np.int64) for k, v in columns.items()}
        )

    roots = find_component_roots(
        len(block_idx), _find_candidate_pairs(minhashes, bounds[1:][block_idx], forest)
    )
    # Derive the group ID from its members so it is the same in every tree that finds the group.
    group_ids = np.zeros(len(roots), np.uint64)
    np.add.at(group_ids, roots, mix64(blocks["set_id"].to_numpy()))
    grouped_rows = np.flatnonzero(np.bincount(roots)[roots] > 1)
    yield build_batch(grouped_rows, group=group_ids[roots[grouped_rows]])

    rows = np.flatnonzero(blocks["blocks"].to_numpy() > 1)
    differs_from_medoid = minhashes[rows] != minhashes[bounds[block_idx[rows]]]
    priorities = mix64(
        blocks["node"].to_numpy()[rows, None] + np.arange(forest.coordinates)
    )
    priorities[~differs_from_medoid] = 0
    for coordinate in np.argsort(priorities, axis=1)[:, -_BRANCHES:].T:
        priority = priorities[np.arange(len(rows)), coordinate]
        child_ids = mix64(priority + minhashes[rows, coordinate])
        yield build_batch(rows[priority > 0], node=child_ids[priority > 0])


def _find_candidate_pairs(
    minhashes: np.ndarray, block_end: np.ndarray, forest: Forest
) -> np.ndarray:
    """Find row pairs in each block with enough matching MinHash values, one offset at a time."""
    pairs = [np.zeros((2, 0), np.int64)]
    left = np.arange(len(minhashes))
    offset = 1
    while len(left := left[left + offset < block_end[left]]):
        match_counts = (minhashes[left] == minhashes[left + offset]).sum(
            axis=1, dtype=np.uint32
        )
        candidates = left[match_counts >= forest.least_agreement]
        pairs.append([candidates, candidates + offset])
        offset += 1
    return np.concatenate(pairs, axis=1)
