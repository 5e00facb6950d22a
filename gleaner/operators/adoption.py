"""Stylesheet adoption metrics, aggregated from pages to sites to top-level domains (TLDs).

A site is a host. Pages are partially aggregated within each task before any shuffle, so payloads
never cross the network and even the largest host emits one row per task. Columns are named after
Bootstrap, the default rule, but any ``StylesheetRule`` can be used.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleaner.functions.headers import is_html
from gleaner.functions.html import (
    BOOTSTRAP_RULE,
    StylesheetRule,
    bootstrap_version,
    extract_stylesheet_names,
)
from gleaner.functions.numbers import wilson_interval
from gleaner.operators.pages import filter_matching_pages, with_hosts, with_links
from gleaner.operators.ranking import top_k
from gleaner.operators.records import corruption_report, with_record_fields

MIN_SITES = 100
Z_95_PERCENT = 1.96


def aggregate_site_usage(
    pages: DataFrame, *group_cols: str, rule: StylesheetRule = BOOTSTRAP_RULE
) -> DataFrame:
    """Aggregate stylesheet usage and page counts per host and ``group_cols``."""
    uses_stylesheet = F.col("uses_bootstrap")
    return (
        flag_pages(pages, rule)
        .groupBy("tld", "host", *group_cols)
        .agg(
            F.bool_or(uses_stylesheet).alias("uses_bootstrap"),
            F.count("*").alias("n_pages"),
            F.count_if(uses_stylesheet).alias("n_bootstrap_pages"),
        )
    )


def flag_pages(pages: DataFrame, rule: StylesheetRule = BOOTSTRAP_RULE) -> DataFrame:
    """Add ``uses_bootstrap`` to each page."""
    return pages.withColumn("uses_bootstrap", rule.matches_page(F.col("payload")))


def extract_country_pages(frames: DataFrame, countries: DataFrame) -> DataFrame:
    """Extract HTML pages under country TLDs from archive frames, plus one row per corrupt file.

    Only the corrupt-file rows have a ``damage`` report. Including them lets a single scan of the
    archives produce both the result and the list of files that could not be fully read.
    """
    records = with_record_fields(frames).withColumn("damage", corruption_report())
    pages = with_hosts(
        records.filter(is_html(F.col("content_type")) | F.col("damage").isNotNull())
    )
    return pages.join(countries, "tld", "left").filter(
        "country IS NOT NULL OR damage IS NOT NULL"
    )


def merge_redirected_sites(sites: DataFrame, redirect_groups: DataFrame) -> DataFrame:
    """Merge hosts with the same TLD and ``group_host`` into a single site."""
    return (
        sites.join(redirect_groups, "host", "left")
        .groupBy("tld", F.coalesce("group_host", "host").alias("host"))
        .agg(
            F.bool_or("uses_bootstrap").alias("uses_bootstrap"),
            F.sum("n_pages").alias("n_pages"),
        )
    )


def aggregate_domain_usage(sites: DataFrame, *group_cols: str) -> DataFrame:
    """Count pages, sites and sites using the stylesheet per ``tld`` and ``group_cols``."""
    return sites.groupBy("tld", *group_cols).agg(
        F.sum("n_pages").alias("n_pages"),
        F.count("*").alias("n_sites"),
        F.count_if("uses_bootstrap").alias("n_bootstrap"),
    )


def with_ratio(domains: DataFrame) -> DataFrame:
    """Add ``ratio``, the share of sites that use the stylesheet."""
    return domains.withColumn("ratio", F.col("n_bootstrap") / F.col("n_sites"))


def filter_by_min_sites(domains: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Keep rows with at least ``min_sites`` sites."""
    return domains.filter(F.col("n_sites") >= min_sites)


def compute_country_ratios(
    domains: DataFrame, countries: DataFrame, min_sites: int = MIN_SITES
) -> DataFrame:
    """Compute a separate adoption ratio for each country TLD with at least ``min_sites`` sites."""
    country_domains = filter_by_min_sites(domains, min_sites).join(countries, "tld")
    return with_ratio(
        country_domains.select("tld", "country", "n_sites", "n_bootstrap")
    )


def compute_pooled_country_ratios(
    domains: DataFrame, countries: DataFrame, min_sites: int = MIN_SITES
) -> DataFrame:
    """Compute the adoption ratio per country with at least ``min_sites`` sites across its TLDs."""
    pooled = (
        domains.join(countries, "tld")
        .groupBy("country")
        .agg(
            F.count("*").cast("int").alias("n_tlds"),
            F.sum("n_sites").alias("n_sites"),
            F.sum("n_bootstrap").alias("n_bootstrap"),
        )
    )
    return with_ratio(filter_by_min_sites(pooled, min_sites))


def rank_by_ratio(ratios: DataFrame, tie_break: str = "tld") -> DataFrame:
    """Prepend a ``position`` column that ranks rows by ascending ratio.

    The window is unpartitioned, so this is intended for inputs no larger than the country lookup.
    """
    position = F.row_number().over(Window.orderBy("ratio", tie_break))
    return ratios.select(position.alias("position"), "*")


def compute_ratio_intervals(domains: DataFrame, z: float = Z_95_PERCENT) -> DataFrame:
    """Return each TLD's counts and the Wilson score interval of its adoption ratio."""
    low, high = wilson_interval(F.col("n_bootstrap"), F.col("n_sites"), z)
    return domains.select(
        "tld",
        "n_sites",
        "n_bootstrap",
        low.alias("ratio_low"),
        high.alias("ratio_high"),
    )


def compare_pages_with_sites(sites: DataFrame) -> DataFrame:
    """Compare page-level and site-level ratios per TLD, and report the host with the most pages."""
    n_pages = F.sum("n_pages")
    return sites.groupBy("tld").agg(
        n_pages.alias("n_pages"),
        F.count("*").alias("n_sites"),
        (F.sum("n_bootstrap_pages") / n_pages).alias("page_ratio"),
        (F.count_if("uses_bootstrap") / F.count("*")).alias("site_ratio"),
        F.min(F.struct(-F.col("n_pages"), "host"))["host"].alias("largest_host"),
        (F.max("n_pages") / n_pages).alias("largest_share"),
    )


def compare_detection_rules(
    pages: DataFrame, rule: StylesheetRule = BOOTSTRAP_RULE
) -> DataFrame:
    """Count sites per TLD matched by only the strict rule, only the tolerant rule, or both."""
    strict = F.col("strict")
    tolerant = F.col("tolerant")
    return (
        flag_pages(pages, rule)
        .groupBy("tld", "host")
        .agg(
            F.bool_or("uses_bootstrap").alias("strict"),
            F.bool_or(rule.matches_tolerantly(F.col("payload"))).alias("tolerant"),
        )
        .groupBy("tld")
        .agg(
            F.count("*").alias("n_sites"),
            F.count_if(strict & tolerant).alias("n_both"),
            F.count_if(strict & ~tolerant).alias("n_strict_only"),
            F.count_if(tolerant & ~strict).alias("n_tolerant_only"),
        )
    )


def count_sites_per_version(pages: DataFrame) -> DataFrame:
    """Count distinct sites per TLD and linked Bootstrap version."""
    return (
        filter_matching_pages(pages)
        .withColumn("link", F.explode("links"))
        .groupBy("tld", bootstrap_version(F.col("link")).alias("version"))
        .agg(F.count_distinct("host").alias("n_sites"))
    )


def get_top_stylesheets(pages: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` stylesheet files per TLD by site count, with their share of sites."""
    # Add a null sentinel stylesheet to every page. It ranks first and holds the TLD's total
    # site count, which avoids a second scan.
    stylesheets = F.array_prepend(
        extract_stylesheet_names(F.col("links")), F.lit(None).cast("string")
    )
    counts = (
        with_links(pages)
        .select("tld", "host", F.explode(stylesheets).alias("sheet"))
        .groupBy("tld", "sheet")
        .agg(F.count_distinct("host").alias("n_sites"))
    )
    share = F.col("n_sites") / F.max("n_sites").over(Window.partitionBy("tld"))
    return (
        top_k(counts, ["tld"], [F.desc("n_sites"), F.asc_nulls_first("sheet")], k + 1)
        .select(
            "tld",
            (F.col("rank") - 1).alias("rank"),
            "sheet",
            "n_sites",
            share.alias("share"),
        )
        .filter(F.col("sheet").isNotNull())
    )
