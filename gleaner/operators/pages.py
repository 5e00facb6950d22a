"""Extract HTML pages and links from crawl records (``url``, ``content_type``, ``payload``)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.functions.headers import is_html
from gleaner.functions.html import BOOTSTRAP_RULE, StylesheetRule
from gleaner.functions.urls import canonical_host, host_tld, url_host


def filter_html_records(records: DataFrame) -> DataFrame:
    """Return the records served as ``text/html``, regardless of HTTP status."""
    return records.filter(is_html(F.col("content_type")))


def with_hosts(df: DataFrame, canonical: bool = False) -> DataFrame:
    """Add the ``host`` and ``tld`` of each ``url``, normalizing the host if ``canonical``."""
    host = url_host(F.col("url"))
    hosts = df.withColumn("host", canonical_host(host) if canonical else host)
    return hosts.withColumn("tld", host_tld(F.col("host")))


def extract_html_pages(records: DataFrame, canonical_hosts: bool = False) -> DataFrame:
    """Return the HTML records with ``host`` and ``tld`` columns added."""
    return with_hosts(filter_html_records(records), canonical_hosts)


def filter_country_tlds(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the rows whose ``tld`` is in the ``countries`` lookup table.

    Best applied after aggregating: if the lookup is small enough to broadcast, Spark pushes the
    semi join below the aggregation. Otherwise, only the aggregated rows are shuffled.
    """
    return df.join(countries, "tld", "left_semi")


def with_country(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add the ``country`` of each ``tld``, defaulting to an empty string if there is no match."""
    return df.join(countries.select("tld", "country"), "tld", "left").fillna(
        {"country": ""}
    )


def with_links(pages: DataFrame, rule: StylesheetRule = BOOTSTRAP_RULE) -> DataFrame:
    """Add ``links``, the array of stylesheet links in each page's head."""
    return pages.withColumn("links", rule.links(F.col("payload")))


def explode_links(pages: DataFrame, rule: StylesheetRule = BOOTSTRAP_RULE) -> DataFrame:
    """Return a row per stylesheet link, with 1-based ``link_no``, ``link`` and ``is_bootstrap``."""
    links = F.posexplode(rule.links(F.col("payload"))).alias("link_no", "link")
    return pages.select("*", links).withColumns(
        {
            "link_no": F.col("link_no") + 1,
            "is_bootstrap": rule.matches_link(F.col("link")),
        }
    )


def filter_matching_pages(
    pages: DataFrame, rule: StylesheetRule = BOOTSTRAP_RULE
) -> DataFrame:
    """Return the pages that load the rule's stylesheet, keeping only the matching ``links``."""
    matching_links = F.filter("links", lambda link: rule.matches_link(link))
    matching_pages = pages.filter(rule.matches_page(F.col("payload")))
    return with_links(matching_pages, rule).withColumn("links", matching_links)
