"""Incrementally update adoption ratios as crawl archives arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.functions.html import BOOTSTRAP_RULE, StylesheetRule
from gleaner.operators.adoption import (
    MIN_SITES,
    extract_country_pages,
    compute_country_ratios,
    flag_pages,
)
from gleaner.operators.layout import deduplicate_within_batches
from gleaner.sources.merge_table import MergeTable, keep_latest_version
from gleaner.streaming.runner import (
    UNTIL_EXHAUSTED,
    Schedule,
    computed_once,
    run_batches,
)


def ratios_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the ratios table that ``track_ratios`` publishes, versioned by ``batch``."""
    return MergeTable(
        spark,
        f"{output}/ratios",
        "tld string, country string, n_sites bigint, n_bootstrap bigint, ratio double, "
        "batch bigint",
        lambda df: keep_latest_version(df, ["tld"], "batch"),
    )


def damaged_files_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the table of corrupt archives that ``track_ratios`` could not fully read."""
    schema = "file_path string, readable_bytes bigint, reason string"
    return MergeTable(spark, f"{output}/damaged_files", schema)


def track_ratios(
    frames: DataFrame,
    countries: DataFrame,
    output: str,
    schedule: Schedule = UNTIL_EXHAUSTED,
    min_sites: int = MIN_SITES,
    rule: StylesheetRule = BOOTSTRAP_RULE,
) -> DataFrame:
    """Publish the adoption ratio per country TLD after each micro-batch of archive frames.

    Each page emits an event for its host, and another if it uses the stylesheet. Stateful
    deduplication passes each event once, so a batch only increments the per-TLD counts and
    never rereads earlier archives or sites.
    """
    spark = frames.sparkSession
    ratios = ratios_table(spark, output)
    damaged_files = damaged_files_table(spark, output)
    counts = MergeTable(
        spark,
        f"{output}/domain_counts",
        "tld string, n_sites bigint, n_bootstrap bigint",
        lambda df: df.groupBy("tld").agg(
            F.sum("n_sites").alias("n_sites"), F.sum("n_bootstrap").alias("n_bootstrap")
        ),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch) as new_events:
            read_errors = new_events.filter("reason IS NOT NULL")
            damaged_files.merge(
                read_errors.select("file_path", "readable_bytes", "reason"), batch_id
            )
            increments = new_events.filter("reason IS NULL").selectExpr(
                "tld", "bigint(NOT of_use) AS n_sites", "bigint(of_use) AS n_bootstrap"
            )
            counts.merge(increments, batch_id)
        current_ratios = compute_country_ratios(counts.read(), countries, min_sites)
        ratios.merge(
            current_ratios.withColumn("batch", F.lit(batch_id).cast("bigint")), batch_id
        )

    run_batches(
        _extract_new_events(frames, countries, rule), process_batch, output, schedule
    )
    return ratios.read().drop("batch")


def _extract_new_events(
    frames: DataFrame, countries: DataFrame, rule: StylesheetRule
) -> DataFrame:
    """Emit a row for each new host, its first stylesheet use (``of_use``) and each read error."""
    is_usage_event = F.explode(
        F.array_distinct(F.array(F.lit(False), "uses_bootstrap"))
    )
    pages = flag_pages(extract_country_pages(frames, countries), rule)
    events = pages.select("tld", "host", "damage.*", is_usage_event.alias("of_use"))
    return deduplicate_within_batches(events).dropDuplicates()
