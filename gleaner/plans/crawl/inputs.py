"""Shared inputs for crawl queries."""

from pyspark.sql import DataFrame, SparkSession

from gleaner.operators.adoption import aggregate_site_usage
from gleaner.operators.pages import extract_html_pages, filter_country_tlds
from gleaner.sources.tables import read_table


def load_crawl_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the crawl records and the country lookup table."""
    return read_table(spark, data_dir, "crawl_records"), read_table(
        spark, data_dir, "country_tlds"
    )


def country_sites(
    records: DataFrame, countries: DataFrame, *group_cols: str
) -> DataFrame:
    """Aggregate Bootstrap usage by site and ``group_cols``, keeping only country TLDs."""
    return filter_country_tlds(
        aggregate_site_usage(extract_html_pages(records), *group_cols), countries
    )
