"""Exact set-similarity join within large buckets, for pairs that are not yet connected.

Each set is represented by its symmetric difference from the bucket's centre set. Two sets differ
in exactly the elements where their differences do, so given a Jaccard threshold ``t`` and

    excess = (1 + t) * |difference| - (1 - t) * |set|

they match if and only if the sum of their excesses is at most ``2 * (1 + t)`` times the overlap of
their differences. The centre has the minimum excess. Matching sets with disjoint differences
therefore both match the centre, and a prefix-filter join on the differences finds the other pairs.
The choice of centre affects only performance.
"""

from collections.abc import Callable
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.llm.batches import (
    MEGABYTE,
    Batches,
    lengths_to_bounds,
    slice_batches_by_bytes,
)
from gleaner.storage import materialize_and_release

ElementExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_BLOCK_SETS = 16


def find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return members of buckets (``crowd``) with multiple components, adding size ``n_sets``."""
    multi_component_buckets = (
        members.groupBy("crowd")
        .agg(
            F.count("*").alias("n_sets"),
            F.expr("min(component) < max(component) AS divided"),
        )
        .filter("divided")
        .drop("divided")
    )
    return members.join(materialize_and_release(multi_component_buckets), "crowd")


def find_cross_component_edges(
    members: DataFrame, extract_elements: ElementExtractor, threshold: Fraction
) -> DataFrame:
    """Return enough edges ``(a, b)`` to connect all components with matching sets in a bucket.

    ``members`` is the output of ``find_multi_component_buckets`` plus a ``text`` column, where
    ``crowd`` is the ``set_id`` of the bucket's centre. ``extract_elements`` returns each text's
    distinct hashes and the per-text offsets.
    """
    sets = materialize_and_release(
        _compute_set_differences(members, extract_elements, threshold)
    )
    matches_centre = F.expr("excess + centre_excess <= 0")
    centre_edges = sets.filter(matches_centre).selectExpr(
        "component AS a", "centre_component AS b"
    )
    component = F.when(matches_centre, F.col("centre_component")).otherwise(
        F.col("component")
    )
    sets = materialize_and_release(
        _find_shared_differences(sets.withColumn("component", component))
    )

    overlap_weight = 2 * (threshold.denominator + threshold.numerator)
    pairs = _find_prefix_candidates(sets, overlap_weight)
    for side in "ab":
        side_columns = (
            f"set_id AS {side}_id",
            f"component AS {side}",
            f"shared.element AS {side}_shared",
        )
        pairs = pairs.join(
            sets.selectExpr("crowd", *side_columns), ["crowd", f"{side}_id"]
        )
    overlap = F.size(F.array_intersect("a_shared", "b_shared")).cast("long")
    matched_pairs = pairs.filter(overlap_weight * overlap >= F.col("excess"))
    return matched_pairs.select("a", "b").union(centre_edges).filter("a != b")


def _compute_set_differences(
    members: DataFrame, extract_elements: ElementExtractor, threshold: Fraction
) -> DataFrame:
    """Compute each set's ``difference`` from the centre and its ``excess``.

    The excess is scaled by the threshold's denominator to keep it an integer.
    """
    numerator, denominator = threshold.as_integer_ratio()

    def compute_differences(batches: Batches) -> Batches:
        for batch in slice_batches_by_bytes(batches, MEGABYTE):
            hashes, bounds = extract_elements(batch["text"])
            differences, centres = [], []
            rows = zip(batch["is_centre"].to_pylist(), batch["component"].to_pylist())
            for (start, stop), (is_centre, component) in zip(pairwise(bounds), rows):
                if is_centre:
                    centre = hashes[start:stop]
                    centre_component = component
                differences.append(
                    np.setxor1d(hashes[start:stop], centre, assume_unique=True)
                )
                centres.append((len(centre), centre_component))
            lengths = np.array([len(difference) for difference in differences])
            centre_sizes, centre_components = np.transpose(centres)
            elements = np.concatenate(differences).view(np.int64)
            yield pa.record_batch(
                {name: batch[name] for name in ("crowd", "set_id", "component")}
                | {
                    "excess": (denominator + numerator) * lengths
                    - (denominator - numerator) * np.diff(bounds),
                    "centre_excess": (numerator - denominator) * centre_sizes,
                    "centre_component": centre_components,
                    "difference": pa.ListArray.from_arrays(
                        lengths_to_bounds(lengths), elements
                    ),
                }
            )

    # Split each bucket into blocks, replicating the centre as the first row of every block.
    is_centre = F.col("set_id") == F.col("crowd")
    n_blocks = F.ceil(F.col("n_sets") / _BLOCK_SETS)
    hashed_block = F.array(F.pmod(F.xxhash64("set_id"), n_blocks))
    block = F.explode(
        F.when(is_centre, F.sequence(F.lit(0), n_blocks - 1)).otherwise(hashed_block)
    )
    schema = (
        "crowd long, set_id long, component long, excess long, centre_excess long, "
        "centre_component long, difference array<long>"
    )
    return (
        members.select("*", is_centre.alias("is_centre"), block.alias("block"))
        .repartition("crowd", "block")
        .sortWithinPartitions("crowd", "block", F.desc("is_centre"))
        .mapInArrow(compute_differences, schema)
    )


def _find_shared_differences(sets: DataFrame) -> DataFrame:
    """Collect each set's difference elements that are ``shared`` across components, rarest first.

    ``in_main`` is true if the set belongs to the component where the element is most frequent.
    """
    set_elements = sets.withColumn("element", F.explode("difference")).drop(
        "difference"
    )
    shared_elements = (
        set_elements.groupBy("crowd", "element", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("crowd", "element")
        .agg(
            F.sum("n").alias("holders"), F.max(F.struct("n", "component")).alias("main")
        )
        .filter("holders > main.n")
    )
    entry = F.struct(
        "holders", "element", F.expr("component = main.component").alias("in_main")
    )
    return (
        set_elements.join(
            materialize_and_release(shared_elements), ["crowd", "element"]
        )
        .groupBy("crowd", "set_id", "component", "excess", "centre_excess")
        .agg(F.sort_array(F.collect_list(entry)).alias("shared"))
    )


def _find_prefix_candidates(sets: DataFrame, overlap_weight: int) -> DataFrame:
    """Return cross-component pairs whose weighted overlap could reach their combined ``excess``.

    Each common element contributes ``overlap_weight``, and the position of the first one bounds
    the overlap. Sets in an element's main component are never joined to each other, so a connected
    bucket produces no pairs.
    """
    prefixes = (
        sets.select("*", F.posexplode("shared").alias("place", "entry"))
        .withColumn(
            "room", overlap_weight * (F.size("shared") - F.col("place")).cast("long")
        )
        .filter("room >= excess + centre_excess")
        .select(
            "crowd",
            "set_id",
            "component",
            "excess",
            "room",
            "entry.element",
            "entry.in_main",
        )
    )
    # A shorter prefix is enough for the set with the smaller excess in each pair.
    partner_in_main = F.explode(
        F.array_distinct(F.array(F.lit(False), ~F.col("in_main")))
    )
    short_prefixes = prefixes.filter("room >= 2 * excess").withColumn(
        "in_main", partner_in_main
    )
    return (
        short_prefixes.alias("a")
        .join(prefixes.alias("b"), ["crowd", "element", "in_main"])
        .filter(
            "a.component != b.component AND (a.excess, a.set_id) < (b.excess, b.set_id)"
        )
        .filter("least(a.room, b.room) >= a.excess + b.excess")
        .selectExpr(
            "crowd", "a.set_id a_id", "b.set_id b_id", "a.excess + b.excess AS excess"
        )
        .distinct()
    )
