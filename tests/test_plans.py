"""Tests for the physical plan properties that let queries scale to large inputs."""

import re

import pytest

from gleaner.operators import street_art
from gleaner.operators.layout import (
    lookup_join,
    repartition_if_needed,
    deduplicate_within_batches,
)
from gleaner.operators.proximity import proximity_join, find_nearest
from gleaner.plans.catalog import all_queries
from tests.support import (
    data_dir,
    executed_plan,
    collect_sorted_rows,
    settings,
    shuffled_bytes,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Lower the AQE thresholds so that a partition of a few kilobytes counts as skewed.
SKEW_JOIN_CONF = NO_BROADCASTS | {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


@pytest.fixture
def plan_of(spark):
    def get_plan(query_name):
        with settings(spark, NO_BROADCASTS):
            return executed_plan(all_queries()[query_name](spark, data_dir("sf0.01")))

    return get_plan


@pytest.mark.parametrize(
    "name",
    [
        "proximity_join",
        "quarters_not_in",
        "match_rate_by_margin",
    ],
)
def test_joins_avoid_broadcasts_cartesian_products_and_python_udfs(plan_of, name):
    assert not re.search("Broadcast|Cartesian|Python|Arrow", plan_of(name))


def test_ratio_query_scans_three_columns_once_and_does_not_shuffle_payload(plan_of):
    downstream, _, scan_stage = plan_of("bootstrap_ratio_by_domain").partition(
        "partial_max(uses"
    )
    assert "payload" not in downstream
    [scan] = re.findall("FileScan.*payload.*", scan_stage)
    assert "StringContains(content_type,text/html)" in scan
    assert "ReadSchema: struct<url:string,content_type:string,payload:binary>" in scan


def test_top_k_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit.*, 3, Partial", plan_of("top_k_per_window"))


def test_trade_totals_scan_and_split_once_for_all_grouping_levels(plan_of):
    plan = plan_of("trade_totals_by_material_and_item")
    assert (plan.count("FileScan"), plan.count("split(")) == (1, 1)


def test_hot_lookup_key_triggers_skew_join(spark):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    with settings(spark, SKEW_JOIN_CONF):
        assert "skew=true" in executed_plan(
            lookup_join(df, df.groupBy("key").count(), "key")
        )


def test_hot_grid_cell_triggers_skew_join(spark):
    ids = spark.range(0, 60_000, numPartitions=8)
    targets = ids.selectExpr(
        "id", "if(id % 3 = 0, 0D, id * 50D) AS x", "id % 2 * 1D AS y"
    )
    probes = spark.range(100).selectExpr("id * 50D AS x", "id % 2 * 1D AS y")
    with settings(spark, SKEW_JOIN_CONF):
        assert "skew=true" in executed_plan(proximity_join(probes, targets, 10.0))


def test_duplicate_coordinates_do_not_cause_join_explosion(spark):
    n = 100_000
    points = spark.range(n).selectExpr("id", "sign(id + 1D) AS x", "sign(id + 1D) AS y")
    artworks = points.selectExpr(
        "id AS artwork_id", "'Zuil' AS naam", "1900 AS bouwjaar", "x", "y"
    )
    addresses = points.selectExpr(
        "id AS address_id",
        "'Laan' AS street",
        "if(id % 2 = 0, string(id), NULL) quarter",
        "x",
        "y",
    )
    rates_df = street_art.compute_match_rates(artworks, addresses, [5])
    assert collect_sorted_rows(rates_df) == [(5, n * n, n, 0, n, n // 2)]
    for result_df, column, expected in [
        (street_art.find_oldest_artworks(artworks, addresses), "n_tied", n),
        (street_art.find_nearest_addresses(artworks, addresses), "address_id", 0),
        (street_art.cluster_artworks(artworks), "cluster_size", n),
        (street_art.impute_quarters(addresses), "quarter", "0"),
    ]:
        assert collect_sorted_rows(result_df.select(column).distinct()) == [(expected,)]


def test_quarter_profile_shuffles_addresses_far_from_artworks_only_twice(spark):
    addresses = spark.range(20_000).selectExpr(
        "rand(1) * 1e4 AS x", "rand(100) * 1e4 AS y", "string(id % 5) AS quarter"
    )
    artworks = spark.range(10).selectExpr(
        "id * 1e3 AS x", "id * 1e3 AS y", "1900 AS bouwjaar"
    )
    baseline_bytes = shuffled_bytes(
        spark, addresses.groupBy(addresses.columns).count().collect
    )
    actual_bytes = shuffled_bytes(
        spark, lambda: street_art.profile_quarters(artworks, addresses).collect()
    )
    assert actual_bytes < 2.5 * baseline_bytes


@pytest.mark.parametrize(
    ("n_probes", "n_targets", "most"), [(5000, 3, 11.5), (3, 5000, 2)]
)
def test_find_nearest_expands_radius_without_extra_shuffles(
    spark, n_probes, n_targets, most
):
    """Unmatched probes carry over without an extra join, and the search stops when none remain."""

    def make_random_points(n):
        return spark.range(0, n, numPartitions=1).selectExpr(
            "rand(1) * 2e3 x", "rand(9) * 2e3 y"
        )

    probes = make_random_points(n_probes)
    targets = make_random_points(n_targets).selectExpr("*", "1 AS id")
    baseline_bytes = shuffled_bytes(
        spark, make_random_points(5000).repartition("x").collect
    )
    actual_bytes = shuffled_bytes(
        spark, lambda: find_nearest(probes, targets, 250.0).collect()
    )
    assert actual_bytes < most * baseline_bytes


def test_repartitions_only_inputs_with_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        repartition_if_needed(
            spark.range(0, 100, numPartitions=1)
        ).rdd.getNumPartitions()
        == parallelism
    )
    partitioned_df = spark.range(0, 100, numPartitions=parallelism)
    assert repartition_if_needed(partitioned_df) is partitioned_df


def test_deduplication_keeps_one_copy_per_batch(spark):
    df = spark.range(0, 2000, numPartitions=2).selectExpr(
        "if(id % 2 = 0, 'hot', NULL) AS key"
    )
    assert collect_sorted_rows(deduplicate_within_batches(df)) == [
        (None,),
        (None,),
        ("hot",),
        ("hot",),
    ]
