"""Track sites and TLDs across crawls. Crawl labels must sort chronologically."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleaner.operators.adoption import flag_pages, with_ratio

HOST_OBSERVATIONS_SCHEMA = (
    "host string, tld string, first_seen timestamp, last_seen timestamp, "
    "crawls array<string>, last_crawl string, uses_bootstrap boolean"
)
# 2^14 buckets: a standard error of 0.8% in at most 16 KB per sketch.
SKETCH_BITS = 14


def compute_ratio_trend(counts: DataFrame) -> DataFrame:
    """Add the current and previous crawl's adoption ratios to counts per ``tld`` and ``crawl``."""
    previous_ratio = F.lag("ratio").over(Window.partitionBy("tld").orderBy("crawl"))
    ratios = with_ratio(counts.select("tld", "crawl", "n_sites", "n_bootstrap"))
    return ratios.withColumn("previous_ratio", previous_ratio)


def detect_adoption_changes(sites: DataFrame) -> DataFrame:
    """Find hosts that adopted or dropped Bootstrap between consecutive observations.

    Expects one row per ``host`` and ``crawl``.
    """
    host_window = Window.partitionBy("host").orderBy("crawl")
    return (
        sites.select(
            "host",
            "tld",
            F.lag("crawl").over(host_window).alias("from_crawl"),
            F.col("crawl").alias("to_crawl"),
            F.when(F.col("uses_bootstrap"), "adopted")
            .otherwise("dropped")
            .alias("direction"),
            (
                F.col("uses_bootstrap") != F.lag("uses_bootstrap").over(host_window)
            ).alias("changed"),
        )
        .filter("changed")
        .drop("changed")
    )


def aggregate_host_observations(pages: DataFrame) -> DataFrame:
    """Aggregate pages to one row per host and crawl, in ``HOST_OBSERVATIONS_SCHEMA``."""
    return (
        flag_pages(pages)
        .groupBy("host", "tld", "crawl")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.array("crawl").alias("crawls"),
            F.bool_or("uses_bootstrap").alias("uses_bootstrap"),
        )
        .withColumnRenamed("crawl", "last_crawl")
    )


def combine_sightings(rows: DataFrame) -> DataFrame:
    """Merge observations into one row per host. Input order and duplicates don't matter."""
    latest = F.max(F.struct("last_crawl", "uses_bootstrap"))
    return rows.groupBy("host", "tld").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.array_distinct(F.flatten(F.collect_list("crawls"))).alias("crawls"),
        latest["last_crawl"].alias("last_crawl"),
        latest["uses_bootstrap"].alias("uses_bootstrap"),
    )


def build_site_sketches(pages: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of all hosts and of Bootstrap hosts per ``tld`` and ``crawl``."""
    return (
        flag_pages(pages)
        .select("tld", "crawl", F.xxhash64("host").alias("site"), "uses_bootstrap")
        .groupBy("tld", "crawl")
        .agg(
            F.hll_sketch_agg("site", SKETCH_BITS).alias("sites"),
            F.hll_sketch_agg(
                F.when(F.col("uses_bootstrap"), F.col("site")), SKETCH_BITS
            ).alias("bootstrap_sites"),
        )
    )


def estimate_sites(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sites per ``tld`` and ``crawl``, with a rollup per TLD (null ``crawl``)."""
    n_sites, n_bootstrap = (
        F.hll_sketch_estimate(F.hll_union_agg(name))
        for name in ("sites", "bootstrap_sites")
    )
    return sketches.groupingSets([["tld", "crawl"], ["tld"]], "tld", "crawl").agg(
        n_sites.alias("est_sites"), F.least(n_sites, n_bootstrap).alias("est_bootstrap")
    )
