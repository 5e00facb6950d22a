"""Deduplicate documents by Jaccard similarity of their word shingles, keeping one per group.

Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than the shingle size
forms a single shingle; a null, empty or blank text has no shingles and matches nothing. Identical
shingle sets are deduplicated first. ``chosen_path`` then generates small candidate groups, whose
matches are verified on the full sets, and ``crowd_join`` finds the remaining matches in large
buckets. There are no false positives. A pair exactly at the threshold is found with probability
``recall``, regardless of bucket size, and more similar pairs with higher probability.

Texts are not truncated. The smallest id represents each group, with nulls ordered last. Duplicate
rows are all reported, but only one is retained. Other columns do not affect matching, and empty
input produces empty output.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.llm.batches import (
    MEGABYTE,
    Batches,
    bounds_to_run_ids,
    run_bounds,
    slice_batches_by_bytes,
    rebatch_by_key,
)
from gleaner.llm.chosen_path import Forest, candidate_groups, crowds
from gleaner.llm.corpus import KEY_TYPE, with_doc_key
from gleaner.llm.crowd_join import (
    find_multi_component_buckets,
    find_cross_component_edges,
)
from gleaner.llm.key_filter import bloom_filter_join, split_by_bloom_filter
from gleaner.llm.words import split_words
from gleaner.operators.components import connected_components, find_component_roots
from gleaner.operators.layout import lookup_join, repartition_if_needed
from gleaner.operators.ranking import top_k
from gleaner.storage import materialize_and_release

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9999
LEAF_SIZE = 128

_BATCH_TEXTS = 500
_CHUNK_SHINGLES = 1 << 14


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Documents match if their Jaccard similarity is at least ``threshold``. ``component_id`` is the
    smallest id in the connected component, and ``kept`` is true if that is the document's own id.
    """
    groups = _find_duplicate_groups(docs, shingle_words, threshold, recall, leaf_size)
    return groups.select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("keeper.doc_id").alias("component_id"),
        F.col("key.doc_id").eqNullSafe(F.col("keeper.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row with the smallest id from each near-duplicate group."""
    groups = _find_duplicate_groups(docs, shingle_words, threshold, recall, leaf_size)
    key_counts = groups.groupBy("key", F.expr("key != keeper").alias("dropped")).count()
    duplicate_keys = materialize_and_release(key_counts.filter("dropped OR count > 1"))
    candidates, unaffected_rows = split_by_bloom_filter(
        with_doc_key(docs), duplicate_keys.select("key")
    )
    distinct_rows = top_k(candidates, ["key"], ["doc_id"], 1)
    retained_rows = distinct_rows.join(
        duplicate_keys.filter("dropped"), "key", "left_anti"
    )
    return retained_rows.select("row.*").union(unaffected_rows.select("row.*"))


def _find_duplicate_groups(
    docs: DataFrame, shingle_words: int, threshold: float, recall: float, leaf_size: int
) -> DataFrame:
    """Return each row's ``key``, shingle set ``size`` and group representative (``keeper``)."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    forest = Forest.for_recall(threshold, recall, leaf_size)
    threshold_ratio = Fraction(threshold).limit_denominator()
    # Cast to the stored key type up front. A cast in the join would shuffle the texts again.
    texts = with_doc_key(docs).select(F.col("key").cast(KEY_TYPE), "text")
    sketches = materialize_and_release(
        _compute_sketches(repartition_if_needed(texts), shingle_words, forest)
    )
    sets = materialize_and_release(
        sketches.filter("size > 0")
        .groupBy("digest", "size", "signature")
        .agg(
            F.min(F.struct(F.isnull("key.doc_id").alias("no_id"), "key")).alias("first")
        )
        .withColumn("set_id", F.monotonically_increasing_id())
    )

    def with_texts(df: DataFrame) -> DataFrame:
        keyed_rows = materialize_and_release(
            df.join(sets.select("set_id", "first.key"), "set_id")
        )
        return bloom_filter_join(texts, keyed_rows, merge_copies=True).drop("key")

    candidates = materialize_and_release(candidate_groups(sets, forest))
    edges = _confirmed_links(with_texts(candidates), shingle_words, threshold_ratio)
    components = connected_components(materialize_and_release(edges)).toDF(
        "set_id", "component"
    )

    members = crowds(sets, forest).join(components, "set_id", "left")
    members = members.withColumn("component", F.coalesce("component", "set_id"))
    multi_component_members = materialize_and_release(
        find_multi_component_buckets(materialize_and_release(members))
    )
    if not multi_component_members.isEmpty():
        extract_shingles = partial(_hash_shingles, shingle_words=shingle_words)
        edges = materialize_and_release(
            find_cross_component_edges(
                with_texts(multi_component_members), extract_shingles, threshold_ratio
            )
        )
        components = _merge_components(components, edges)

    min_keys = (
        sets.join(components, "set_id")
        .groupBy("component")
        .agg(F.min("first").alias("best"))
    )
    representatives = sets.join(
        lookup_join(components, min_keys, "component"), "set_id", "left"
    ).select("digest", F.coalesce("best.key", "first.key").alias("keeper"))
    return sketches.join(representatives, "digest", "left").select(
        "key", "size", F.coalesce("keeper", "key").alias("keeper")
    )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the ``components`` connected by ``edges``. Unlisted sets are singleton components."""
    if edges.isEmpty():
        return components
    component_mapping = connected_components(edges).toDF("component", "merged")
    return materialize_and_release(
        components.join(component_mapping, "component", "left")
        .select("set_id", F.coalesce("merged", "component").alias("component"))
        .union(component_mapping)
        .distinct()
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, with per-text offsets."""
    hashes, bounds = split_words(pc.ascii_lower(texts)).shingles(shingle_words)
    for start, stop in pairwise(bounds):
        hashes[start:stop].sort()
    distinct_bounds = run_bounds(bounds_to_run_ids(bounds), hashes)
    return hashes[distinct_bounds[:-1]], np.searchsorted(distinct_bounds, bounds)


def _compute_sketches(
    texts: DataFrame, shingle_words: int, forest: Forest
) -> DataFrame:
    def sketch_batches(batches: Batches) -> Batches:
        for batch in slice_batches_by_bytes(batches, MEGABYTE):
            hashes, bounds = _hash_shingles(batch["text"], shingle_words)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "size": np.diff(bounds),
                    "digest": [
                        xxhash.xxh3_128_digest(hashes[start:stop])
                        for start, stop in pairwise(bounds)
                    ],
                    "signature": forest.signatures(hashes, bounds),
                }
            )

    return texts.mapInArrow(
        sketch_batches, f"key {KEY_TYPE}, size long, digest binary, signature binary"
    )


def _confirmed_links(
    candidates: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Verify candidate groups using exact Jaccard similarity.

    Return at most one edge ``(a, b)`` per row, preserving the connectivity of all verified pairs.
    """
    numerator, denominator = threshold.as_integer_ratio()

    def verify_candidates(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "group", _BATCH_TEXTS):
            hashes, bounds = _hash_shingles(batch["text"], shingle_words)
            edges = []
            for start, stop in pairwise(run_bounds(batch["group"].to_numpy())):
                intersection = _compute_intersection_sizes(
                    hashes, bounds[start : stop + 1]
                )
                union = (
                    np.add.outer(intersection.diagonal(), intersection.diagonal())
                    - intersection
                )
                edges.append(
                    start
                    + np.argwhere(denominator * intersection >= numerator * union).T
                )
            roots = find_component_roots(len(batch), np.concatenate(edges, axis=1))
            yield pa.record_batch(
                {"a": batch["set_id"], "b": batch["set_id"].take(roots)}
            )

    by_group = candidates.repartition("group").sortWithinPartitions("group")
    return by_group.mapInArrow(verify_candidates, "a long, b long").filter("a != b")


def _compute_intersection_sizes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes of the sets in ``bounds`` via their incidence matrix."""
    hashes = hashes[bounds[0] : bounds[-1]]
    order = np.argsort(hashes)
    set_indices = bounds_to_run_ids(bounds)[order]
    shingle_ids = bounds_to_run_ids(run_bounds(hashes[order]))
    intersection_sizes = np.zeros((len(bounds) - 1,) * 2, np.int64)
    for start, stop in pairwise(run_bounds(shingle_ids // _CHUNK_SHINGLES)):
        column_indices = shingle_ids[start:stop] - shingle_ids[start]
        incidence = np.zeros(
            (len(intersection_sizes), column_indices[-1] + 1), np.float32
        )
        incidence[set_indices[start:stop], column_indices] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes
