"""Crawl jobs that write reports and incrementally update tables across crawls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.functions.html import BOOTSTRAP_RULE, StylesheetRule
from gleaner.operators import adoption, country_lists, site_history
from gleaner.operators.pages import extract_html_pages, filter_country_tlds
from gleaner.sources.archives import read_archives
from gleaner.sources.blocks import page_heads
from gleaner.sources.countries import built_in_countries
from gleaner.sources.delimited import write_quoted_ranking
from gleaner.sources.merge_table import MergeTable
from gleaner.sources.tables import replace_crawls
from gleaner.storage import materialize, validate_output_paths


def write_ratio_report(
    spark: SparkSession,
    pattern: str,
    output: str,
    countries: DataFrame | None = None,
    min_sites: int = adoption.MIN_SITES,
    rule: StylesheetRule = BOOTSTRAP_RULE,
) -> DataFrame:
    """Read archive files and write a ranking of country TLDs by Bootstrap adoption ratio.

    Archives are read once. The report is written to ``output/ranking``, and partially readable
    archives are listed in ``output/damaged_files``; a rerun overwrites both. Returns the ranking.
    """
    ranking_path = f"{output}/ranking"
    corrupt_files_path = f"{output}/damaged_files"
    validate_output_paths(spark, pattern, ranking_path, corrupt_files_path)
    if countries is None:
        countries = built_in_countries(spark)

    pages = adoption.extract_country_pages(
        read_archives(spark, pattern, keep=page_heads), countries
    )
    sites = adoption.aggregate_site_usage(pages, "damage", rule=rule)
    domains = materialize(adoption.aggregate_domain_usage(sites, "damage"))
    domains.filter("damage IS NOT NULL").select("damage.*").write.mode(
        "overwrite"
    ).json(corrupt_files_path)

    ratios = adoption.compute_country_ratios(
        domains.filter("damage IS NULL"), countries, min_sites
    )
    ranking = materialize(adoption.rank_by_ratio(ratios))
    write_quoted_ranking(ranking, ranking_path)
    return ranking


def store_crawl_counts(
    records: DataFrame, countries: DataFrame, output: str
) -> DataFrame:
    """Write site counts per TLD for the crawls in ``records``; return counts for all crawls."""
    sites = filter_country_tlds(
        adoption.aggregate_site_usage(extract_html_pages(records), "crawl"), countries
    )
    return replace_crawls(
        adoption.aggregate_domain_usage(sites, "crawl"), f"{output}/counts_by_crawl"
    )


def store_crawl_sketches(
    records: DataFrame, countries: DataFrame, output: str
) -> DataFrame:
    """Write site sketches for the crawls in ``records``; return sketches for all crawls."""
    sketches = filter_country_tlds(
        site_history.build_site_sketches(extract_html_pages(records)), countries
    )
    return replace_crawls(sketches, f"{output}/sketches_by_crawl")


def sites_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the sites table that ``merge_crawls`` maintains under ``output``."""
    return MergeTable(
        spark,
        f"{output}/sites",
        site_history.HOST_OBSERVATIONS_SCHEMA,
        site_history.combine_sightings,
    )


def merge_crawls(records: DataFrame, countries: DataFrame, output: str) -> DataFrame:
    """Upsert each crawl in ``records`` into the sites table, and return the updated table.

    Each crawl is merged atomically and independently of other crawls' records. Merges are
    idempotent and order-independent, so an interrupted job can safely be rerun.
    """
    table = sites_table(records.sparkSession, output)
    observations = materialize(
        filter_country_tlds(
            site_history.aggregate_host_observations(extract_html_pages(records)),
            countries,
        )
    )
    for (crawl,) in sorted(observations.select("last_crawl").distinct().collect()):
        table.merge(observations.filter(F.col("last_crawl") == crawl))
    sites = table.read().withColumnRenamed("crawls", "n_crawls")
    return sites.withColumn("n_crawls", F.size("n_crawls"))


def extract_lookup(pages: DataFrame) -> DataFrame:
    """Build the country lookup from saved list pages, keeping the latest entry per TLD."""
    return country_lists.get_latest_entries(country_lists.parse_list_entries(pages))


def store_lookup(lookup: DataFrame, output: str) -> DataFrame:
    """Validate that TLDs are unique, then write the lookup as ``country_tlds`` under ``output``."""
    lookup = materialize(lookup)
    country_lists.require_unique_tlds(lookup)
    lookup.write.mode("overwrite").parquet(f"{output}/country_tlds.parquet")
    return lookup
