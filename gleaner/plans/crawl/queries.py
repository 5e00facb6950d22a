"""Queries over ``crawl_records`` and the ``country_tlds`` lookup table.

A *page* is a record served as ``text/html``. Its *site* is the unnormalized host in its URL, and
its *domain* is that host's last label (TLD). A site uses Bootstrap if any of its pages links to it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.functions.html import decode_payload
from gleaner.operators import adoption, country_lists, crawl_contents, site_history
from gleaner.operators.layout import repartition_if_needed
from gleaner.operators.pages import (
    extract_html_pages,
    filter_country_tlds,
    explode_links,
    with_country,
)
from gleaner.plans.crawl import jobs
from gleaner.plans.crawl.inputs import country_sites, load_crawl_tables
from gleaner.sources.tables import read_table
from gleaner.storage import validate_output_paths, create_scratch_dir


def country_html_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the decoded HTML of pages under country TLDs."""
    records, countries = load_crawl_tables(spark, data_dir)
    return filter_country_tlds(extract_html_pages(records), countries).select(
        "record_id",
        "url",
        "host",
        "tld",
        decode_payload(F.col("payload")).alias("html"),
    )


def stylesheet_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stylesheet links in each country-TLD page's head, flagging Bootstrap links."""
    records, countries = load_crawl_tables(spark, data_dir)
    links = explode_links(filter_country_tlds(extract_html_pages(records), countries))
    return links.select("record_id", "url", "link_no", "link", "is_bootstrap")


def sites_per_tld(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages, sites and Bootstrap sites per TLD, including non-country TLDs."""
    records, countries = load_crawl_tables(spark, data_dir)
    sites = adoption.aggregate_site_usage(extract_html_pages(records))
    domains = with_country(adoption.aggregate_domain_usage(sites), countries)
    return domains.select("tld", "country", "n_pages", "n_sites", "n_bootstrap")


def bootstrap_ratio_by_domain(
    spark: SparkSession, data_dir: str, min_sites: int = adoption.MIN_SITES
) -> DataFrame:
    """Rank country TLDs that meet the minimum site count by Bootstrap adoption ratio."""
    records, countries = load_crawl_tables(spark, data_dir)
    domains = adoption.aggregate_domain_usage(country_sites(records, countries))
    return adoption.rank_by_ratio(
        adoption.compute_country_ratios(domains, countries, min_sites)
    )


def bootstrap_ratio_by_country(
    spark: SparkSession, data_dir: str, min_sites: int = adoption.MIN_SITES
) -> DataFrame:
    """Rank countries by Bootstrap adoption ratio, pooling each country's TLDs."""
    records, countries = load_crawl_tables(spark, data_dir)
    domains = adoption.aggregate_domain_usage(country_sites(records, countries))
    ratios = adoption.compute_pooled_country_ratios(domains, countries, min_sites)
    return adoption.rank_by_ratio(ratios, tie_break="country")


def bootstrap_ratio_normalized_hosts(
    spark: SparkSession, data_dir: str, min_sites: int = adoption.MIN_SITES
) -> DataFrame:
    """Compute the adoption ratio per country TLD, deduplicating sites by normalized host."""
    records, countries = load_crawl_tables(spark, data_dir)
    sites = adoption.aggregate_site_usage(
        extract_html_pages(records, canonical_hosts=True)
    )
    return adoption.compute_country_ratios(
        adoption.aggregate_domain_usage(sites), countries, min_sites
    )


def bootstrap_ratio_merged_redirects(
    spark: SparkSession, data_dir: str, min_sites: int = adoption.MIN_SITES
) -> DataFrame:
    """Compute the adoption ratio per country TLD, merging hosts linked by permanent redirects."""
    records, countries = load_crawl_tables(spark, data_dir)
    redirect_groups = crawl_contents.group_hosts_by_redirect(records)
    sites = adoption.merge_redirected_sites(
        country_sites(records, countries), redirect_groups
    )
    return adoption.compute_country_ratios(
        adoption.aggregate_domain_usage(sites), countries, min_sites
    )


def bootstrap_ratio_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each country TLD's ratio, avoiding a size cutoff."""
    sites = country_sites(*load_crawl_tables(spark, data_dir))
    return adoption.compute_ratio_intervals(adoption.aggregate_domain_usage(sites))


def page_versus_site_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare page-level and site-level ratios per TLD to show the bias from large hosts."""
    return adoption.compare_pages_with_sites(
        country_sites(*load_crawl_tables(spark, data_dir))
    )


def bootstrap_detection_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sites where the strict and browser-like detection rules disagree."""
    records, countries = load_crawl_tables(spark, data_dir)
    return filter_country_tlds(
        adoption.compare_detection_rules(extract_html_pages(records)), countries
    )


def bootstrap_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sites by country TLD and linked Bootstrap version."""
    records, countries = load_crawl_tables(spark, data_dir)
    return filter_country_tlds(
        adoption.count_sites_per_version(extract_html_pages(records)), countries
    )


def top_stylesheets_per_tld(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten stylesheet files per country TLD by number of linking sites."""
    records, countries = load_crawl_tables(spark, data_dir)
    return adoption.get_top_stylesheets(
        filter_country_tlds(extract_html_pages(records), countries)
    )


def bootstrap_trend_by_crawl(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the stored per-crawl counts and return each TLD's adoption trend across crawls."""
    output = output or create_scratch_dir(spark, "trend")
    return site_history.compute_ratio_trend(
        jobs.store_crawl_counts(*load_crawl_tables(spark, data_dir), output)
    )


def approx_sites_per_tld(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct sites per country TLD from stored sketches, per crawl and overall."""
    output = output or create_scratch_dir(spark, "sketches")
    sketches = jobs.store_crawl_sketches(*load_crawl_tables(spark, data_dir), output)
    return site_history.estimate_sites(sketches)


def site_adoption_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sites that adopted or dropped Bootstrap between two crawls they appear in."""
    return site_history.detect_adoption_changes(
        country_sites(*load_crawl_tables(spark, data_dir), "crawl")
    )


def site_table_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert crawls sequentially into a stored table with one row per site."""
    output = output or create_scratch_dir(spark, "sites")
    return jobs.merge_crawls(*load_crawl_tables(spark, data_dir), output)


def site_redirect_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts linked by permanent redirects, so that moved sites can be deduplicated."""
    return crawl_contents.group_hosts_by_redirect(
        read_table(spark, data_dir, "crawl_records")
    )


def mime_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each crawl's responses and bytes by media type."""
    return crawl_contents.profile_media_types(
        read_table(spark, data_dir, "crawl_records")
    )


def approx_payload_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of payload size per media type."""
    return crawl_contents.estimate_payload_quantiles(
        read_table(spark, data_dir, "crawl_records")
    )


def country_lookup_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the country lookup from saved list pages and store it for the crawl jobs."""
    lookup = jobs.extract_lookup(
        repartition_if_needed(read_table(spark, data_dir, "tld_list_pages"))
    )
    return jobs.store_lookup(lookup, output or create_scratch_dir(spark, "lookup"))


def country_lookup_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the lookup with newly extracted entries upserted, showing what changed."""
    output = output or create_scratch_dir(spark, "lookup")
    validate_output_paths(
        spark, f"{data_dir}/country_tlds.parquet", f"{output}/country_tlds.parquet"
    )
    updates = jobs.extract_lookup(
        repartition_if_needed(read_table(spark, data_dir, "tld_list_pages"))
    )
    existing_lookup = read_table(spark, data_dir, "country_tlds")
    return jobs.store_lookup(
        country_lists.upsert_lookup(existing_lookup, updates), output
    )
