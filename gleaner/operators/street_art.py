"""Assign artworks to city quarters using the points from ``gleaner.operators.registers``.

An artwork *matches* an address if both coordinates differ by less than a margin in metres.
Hundreds of flats can share one point, so only ``match_artworks_to_addresses`` enumerates
artwork-address pairs; everything else works on distinct points.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.operators.components import cluster_points
from gleaner.operators.layout import lookup_join
from gleaner.operators.neighbour_totals import aggregate_neighbours
from gleaner.operators.propagation import propagate_labels
from gleaner.operators.proximity import (
    proximity_join,
    proximity_join_rows,
    find_nearest,
    reduce_to_skyline,
)
from gleaner.operators.ranking import number_rows, top_k
from gleaner.storage import materialize

MARGIN = 10.0
WIDE_MARGIN = 20.0
MAX_NEAREST_DISTANCE = 250.0


def match_artworks_to_addresses(
    artworks: DataFrame, addresses: DataFrame, margin: float = MARGIN
) -> DataFrame:
    """Return every matching artwork-address pair."""
    return proximity_join_rows(
        artworks.drop("lat", "lon"), "artwork_id", addresses, "address_id", margin
    ).select("artwork_id", "address_id", "naam", "bouwjaar", "street", "quarter")


def count_artworks_per_quarter(
    artworks: DataFrame, addresses: DataFrame, *group_cols: str, margin: float = MARGIN
) -> DataFrame:
    """Return ``n_artworks`` and the earliest year (``jaar``) per ``group_cols`` and ``quarter``.

    An artwork counts in every quarter in which it matches an address. Null quarters form their
    own group.
    """
    return count_artworks_from_skylines(
        artworks, build_quarter_skylines(addresses, margin), *group_cols, margin=margin
    )


def build_quarter_skylines(addresses: DataFrame, margin: float = MARGIN) -> DataFrame:
    """Reduce addresses to the skyline points needed to match any position to its quarters."""
    return reduce_to_skyline(addresses, margin, "quarter")


def count_artworks_from_skylines(
    artworks: DataFrame,
    skylines: DataFrame,
    *group_cols: str,
    margin: float,
    broadcast: bool = False
) -> DataFrame:
    """Compute ``count_artworks_per_quarter`` from precomputed skylines.

    ``skylines`` must come from ``build_quarter_skylines`` with the same margin. If ``artworks``
    is known to be small, set ``broadcast`` to avoid shuffling the skylines.
    """
    artwork_points = artworks.groupBy("x", "y", *group_cols).agg(
        F.min("bouwjaar").alias("jaar"), F.count("*").alias("n_artworks")
    )
    matched = _match_points_to_quarters(
        F.broadcast(artwork_points) if broadcast else artwork_points, skylines, margin
    )
    return merge_artwork_counts(matched, *group_cols)


def merge_artwork_counts(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Merge partial ``count_artworks_per_quarter`` results for disjoint sets of artworks."""
    return counts.groupBy(*group_cols, "quarter").agg(
        F.min("jaar").alias("jaar"), F.sum("n_artworks").alias("n_artworks")
    )


def rank_quarters_by_age(counts: DataFrame) -> DataFrame:
    """Rank the output of ``count_artworks_per_quarter`` by earliest artwork year, oldest first."""
    ranked = number_rows(
        counts.select("quarter", "jaar"), ["jaar", "quarter"], "position"
    )
    return ranked.select("position", "quarter", "jaar")


def find_oldest_artworks(
    artworks: DataFrame, addresses: DataFrame, margin: float = WIDE_MARGIN
) -> DataFrame:
    """Return each quarter's oldest artwork, taking the lowest id of the ``n_tied`` in that year."""

    def select_oldest(df: DataFrame, *group_cols: str) -> DataFrame:
        by_year = df.groupBy(*group_cols, "bouwjaar").agg(
            F.min("first").alias("first"), F.sum("n_tied").alias("n_tied")
        )
        return top_k(by_year, group_cols, ["bouwjaar"], 1).drop("rank")

    candidates = artworks.withColumns(
        {"first": F.struct("artwork_id", "naam"), "n_tied": F.lit(1)}
    )
    matched = _match_points_to_quarters(
        select_oldest(candidates, "x", "y"),
        build_quarter_skylines(addresses, margin),
        margin,
    )
    return select_oldest(matched, "quarter").select(
        "quarter", "first.*", "bouwjaar", "n_tied"
    )


def find_quarters_without_art(
    artworks: DataFrame, addresses: DataFrame, margin: float = MARGIN
) -> DataFrame:
    """Return the quarters with no matching artwork.

    Null join keys never match, so a null quarter is always included if present.
    """
    skylines = materialize(build_quarter_skylines(addresses, margin))
    with_art = count_artworks_from_skylines(artworks, skylines, margin=margin)
    return skylines.select("quarter").distinct().join(with_art, "quarter", "left_anti")


def find_artworks_unmatched_by_name(
    artworks: DataFrame, addresses: DataFrame, margin: float = MARGIN
) -> DataFrame:
    """Return the artworks for which no artwork with the same name matches an address.

    Null join keys never match, so artworks with a null name are always included.
    """
    artwork_points = artworks.select("x", "y", "naam").distinct()
    matched_names = (
        proximity_join(artwork_points, reduce_to_skyline(addresses, margin), margin)
        .select("naam")
        .distinct()
    )
    unmatched = lookup_join(artworks, matched_names, "naam", "left_anti")
    return unmatched.select("artwork_id", "naam", "bouwjaar")


def summarize_years(artworks: DataFrame) -> DataFrame:
    """Return one row with the count, mean, sample standard deviation and range of the years."""
    return artworks.agg(
        F.count("bouwjaar").alias("n"),
        F.avg("bouwjaar").alias("mean_year"),
        F.stddev_samp("bouwjaar").alias("stddev_year"),
        F.min("bouwjaar").alias("min_year"),
        F.max("bouwjaar").alias("max_year"),
    )


def profile_quarters(
    artworks: DataFrame, addresses: DataFrame, margin: float = MARGIN
) -> DataFrame:
    """Count each quarter's addresses, addresses near art and artworks, with year statistics."""
    address_counts = materialize(_count_addresses_per_point(addresses))
    matched = (
        proximity_join(reduce_to_skyline(artworks, margin), address_counts, margin)
        .drop("x", "y")
        .distinct()
    )
    near_art = materialize(matched.withColumnsRenamed({"near_x": "x", "near_y": "y"}))
    # Only addresses near an artwork can assign it to a quarter, so the rest can be skipped.
    counts_by_year = count_artworks_per_quarter(
        artworks, near_art, "bouwjaar", margin=margin
    )
    metrics = (
        address_counts.groupBy("quarter")
        .agg(F.sum("n_addresses").alias("n_addresses"))
        .unionByName(
            near_art.groupBy("quarter").agg(F.sum("n_addresses").alias("n_near_art")),
            allowMissingColumns=True,
        )
        .unionByName(counts_by_year, allowMissingColumns=True)
    )
    count_cols = ("n_addresses", "n_near_art", "n_artworks")
    return (
        metrics.fillna(0, count_cols)
        .groupBy("quarter")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.min("bouwjaar").alias("min_year"),
            F.percentile("bouwjaar", 0.5, F.col("n_artworks")).alias("median_year"),
            F.max("bouwjaar").alias("max_year"),
        )
    )


def compute_match_rates(
    artworks: DataFrame, addresses: DataFrame, margins: Sequence[int] = (5, 10, 20, 40)
) -> DataFrame:
    """Compute match and ambiguity counts for each margin without enumerating the pairs."""
    artwork_counts = materialize(
        artworks.groupBy("x", "y").agg(F.count("*").alias("n"))
    )
    address_counts = _count_addresses_per_point(addresses).withColumnsRenamed(
        {"quarter": "label", "n_addresses": "n"}
    )

    def sum_over_artworks(counts: Column) -> Column:
        return F.sum(F.when(F.col("is_left"), counts))

    rates = (
        aggregate_neighbours(
            artwork_counts.withColumn("label", F.lit(None).cast("string")),
            address_counts,
            margins,
        )
        .groupBy("margin")
        .agg(
            sum_over_artworks(F.expr("n * n_near")).alias("n_pairs"),
            sum_over_artworks(F.col("n")).alias("n_matched"),
            sum_over_artworks(F.when(F.col("mixed"), F.col("n"))).alias("n_ambiguous"),
            F.count_distinct("label").alias("n_quarters"),
        )
    )
    return (
        artwork_counts.agg(F.sum("n").alias("n_all"))
        .select("n_all", F.explode(F.lit(list(margins))).alias("margin"))
        .join(rates, "margin", "left")
        .fillna(0)
        .withColumn("n_unmatched", F.col("n_all") - F.col("n_matched"))
        .select(
            "margin", "n_pairs", "n_matched", "n_unmatched", "n_ambiguous", "n_quarters"
        )
    )


def find_nearest_addresses(
    artworks: DataFrame,
    addresses: DataFrame,
    max_distance: float = MAX_NEAREST_DISTANCE,
) -> DataFrame:
    """Return every artwork with its nearest address within ``max_distance`` metres, if any.

    Ties are broken by the lowest address id.
    """
    artworks = materialize(artworks.select("artwork_id", "x", "y"))
    nearest = find_nearest(
        artworks,
        addresses.select("x", "y", "address_id", "street", "quarter"),
        max_distance,
    )
    return artworks.join(nearest, ["x", "y"], "left").select(
        "artwork_id",
        "address_id",
        "street",
        "quarter",
        F.col("distance").alias("distance_m"),
    )


def cluster_artworks(artworks: DataFrame, margin: float = WIDE_MARGIN) -> DataFrame:
    """Cluster neighbouring artworks into connected components.

    Returns every artwork with its cluster's id (the lowest artwork id), size and oldest year.
    """
    points = artworks.select("artwork_id", "bouwjaar", "x", "y")
    members = materialize(cluster_points(points, "artwork_id", margin).drop("x", "y"))
    clusters = members.groupBy("component").agg(
        F.min("artwork_id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.min("bouwjaar").alias("oldest_year"),
    )
    return lookup_join(members, clusters, "component").drop("component", "bouwjaar")


def impute_quarters(addresses: DataFrame, margin: float = WIDE_MARGIN) -> DataFrame:
    """Return each address missing a quarter, imputing the one fewest neighbour ``hops`` away."""
    labelled = addresses.dropna(subset="quarter").withColumnRenamed("quarter", "label")
    unlabelled = materialize(
        addresses.filter("quarter IS NULL").select("address_id", "x", "y")
    )
    return unlabelled.join(
        propagate_labels(labelled, unlabelled, margin), ["x", "y"], "left"
    ).select("address_id", F.col("label").alias("quarter"), "hops")


def _match_points_to_quarters(
    points: DataFrame, skylines: DataFrame, margin: float
) -> DataFrame:
    """Return one row per distinct point and matching quarter."""
    return (
        proximity_join(points, skylines, margin, sparse=True)
        .drop("near_x", "near_y")
        .distinct()
    )


def _count_addresses_per_point(addresses: DataFrame) -> DataFrame:
    return addresses.groupBy("x", "y", "quarter").agg(F.count("*").alias("n_addresses"))
