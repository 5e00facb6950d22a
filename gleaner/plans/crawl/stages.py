"""Pipeline stages from crawl records to the adoption report, each exposed as a DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.functions.html import page_head, decode_payload
from gleaner.operators import adoption
from gleaner.operators.country_lists import parse_list_entries
from gleaner.operators.layout import repartition_if_needed
from gleaner.operators.pages import (
    extract_html_pages,
    filter_html_records,
    filter_country_tlds,
    filter_matching_pages,
    with_country,
    with_hosts,
)
from gleaner.plans.crawl.inputs import country_sites, load_crawl_tables
from gleaner.plans.crawl.queries import bootstrap_ratio_by_domain
from gleaner.sources.delimited import read_quoted_ranking, write_quoted_ranking
from gleaner.sources.tables import read_table
from gleaner.storage import create_scratch_dir


def html_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl records with an HTML content type."""
    pages = filter_html_records(read_table(spark, data_dir, "crawl_records"))
    return pages.select("record_id", "url", "http_status", "content_type")


def url_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the host from each record's URL."""
    hosts = with_hosts(read_table(spark, data_dir, "crawl_records"))
    return hosts.select("record_id", "url", "host")


def host_tlds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TLD and record count for each host."""
    hosts = with_hosts(read_table(spark, data_dir, "crawl_records"))
    return hosts.groupBy("host", "tld").agg(F.count("*").alias("n_records"))


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each HTML page's payload to text."""
    pages = filter_html_records(read_table(spark, data_dir, "crawl_records"))
    return pages.select(
        "record_id", "url", decode_payload(F.col("payload")).alias("html")
    )


def html_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's head, the section searched for stylesheet links."""
    pages = filter_html_records(read_table(spark, data_dir, "crawl_records"))
    return pages.select("record_id", "url", page_head(F.col("payload")).alias("head"))


def country_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages whose TLD is in the country lookup table."""
    records, countries = load_crawl_tables(spark, data_dir)
    return filter_country_tlds(extract_html_pages(records), countries).select(
        "record_id", "url", "host", "tld"
    )


def bootstrap_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages under country TLDs that link to Bootstrap, with the matching links."""
    records, countries = load_crawl_tables(spark, data_dir)
    pages = filter_matching_pages(
        filter_country_tlds(extract_html_pages(records), countries)
    )
    return pages.select("record_id", "url", "links")


def distinct_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sites under country TLDs."""
    records, countries = load_crawl_tables(spark, data_dir)
    return filter_country_tlds(
        extract_html_pages(records).select("tld", "host").distinct(), countries
    )


def bootstrap_sites_per_tld(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sites using Bootstrap per country TLD, omitting TLDs with none."""
    return (
        adoption_ratio(spark, data_dir)
        .filter("n_bootstrap > 0")
        .select("tld", "n_bootstrap")
    )


def adoption_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Bootstrap adoption ratio per country TLD, with no minimum site count."""
    tld_usage = adoption.aggregate_domain_usage(
        country_sites(*load_crawl_tables(spark, data_dir))
    )
    return adoption.with_ratio(tld_usage.drop("n_pages"))


def min_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country TLDs that meet the minimum site count for ranking."""
    return adoption.filter_by_min_sites(adoption_ratio(spark, data_dir)).select(
        "tld", "n_sites"
    )


def country_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the country for each TLD that has a page, defaulting to an empty string."""
    records, countries = load_crawl_tables(spark, data_dir)
    return with_country(extract_html_pages(records).select("tld").distinct(), countries)


def quoted_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the adoption ranking for the stored crawls as a text report and read it back."""
    path = f"{output or create_scratch_dir(spark, 'report')}/ranking"
    write_quoted_ranking(bootstrap_ratio_by_domain(spark, data_dir), path)
    return read_quoted_ranking(spark, path)


def lookup_from_html_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct (TLD, country) pairs from the saved HTML list pages."""
    entries = parse_list_entries(
        repartition_if_needed(read_table(spark, data_dir, "tld_list_pages"))
    )
    return entries.select("tld", "country").distinct()
