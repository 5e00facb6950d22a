"""Queries over ``street_artworks`` and ``city_addresses``.

An artwork matches a quarter if its distance to an address in that quarter is less than the margin
on both axes. The margin is 10 metres by default; some queries use the wide margin of 20 metres.
"""

from pyspark.sql import DataFrame, SparkSession

from gleaner.operators import street_art
from gleaner.operators.registers import get_address_points, get_artwork_points
from gleaner.plans.geo import jobs
from gleaner.plans.geo.inputs import load_cleaned_tables
from gleaner.sources.tables import read_table
from gleaner.storage import create_scratch_dir

# Avoid NOT IN: a single null in the matches makes it return no rows, and Spark broadcasts its
# subquery regardless of size.
QUARTERS_NOT_AMONG_MATCHES = """
    SELECT quarter
    FROM (SELECT DISTINCT quarter FROM addresses WHERE quarter IS NOT NULL) AS named
    WHERE NOT EXISTS (
        SELECT * FROM (SELECT DISTINCT quarter FROM matches) WHERE quarter = named.quarter
    )
"""


def proximity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each artwork to all addresses within the margin."""
    return street_art.match_artworks_to_addresses(*load_cleaned_tables(spark, data_dir))


def artwork_quarter_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL views and return the earliest year per artwork name and quarter."""
    return jobs.register_views(*load_cleaned_tables(spark, data_dir))


def quarters_without_artworks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarters with no matching artworks."""
    return street_art.find_quarters_without_art(*load_cleaned_tables(spark, data_dir))


def quarters_not_in(
    spark: SparkSession, data_dir: str, question: str = QUARTERS_NOT_AMONG_MATCHES
) -> DataFrame:
    """Run a SQL query against the views; the default finds non-null quarters with no artworks."""
    return jobs.run_sql_query(*load_cleaned_tables(spark, data_dir), question)


def quarters_by_oldest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank quarters by the year of their oldest artwork, using the wide margin."""
    artworks, addresses = load_cleaned_tables(spark, data_dir)
    counts = street_art.count_artworks_per_quarter(
        artworks, addresses, margin=street_art.WIDE_MARGIN
    )
    return street_art.rank_quarters_by_age(counts)


def oldest_artwork_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the oldest artwork in each quarter, using the wide margin."""
    return street_art.find_oldest_artworks(*load_cleaned_tables(spark, data_dir))


def unmatched_artworks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artworks whose name does not appear in any address match."""
    return street_art.find_artworks_unmatched_by_name(
        *load_cleaned_tables(spark, data_dir)
    )


def unmatched_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the years of artworks unmatched by name."""
    return street_art.summarize_years(unmatched_artworks(spark, data_dir))


def quarter_art_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute address counts, artwork counts and artwork year statistics per quarter."""
    return street_art.profile_quarters(*load_cleaned_tables(spark, data_dir))


def match_rate_by_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare match coverage and the number of ambiguous matches across margins."""
    return street_art.compute_match_rates(*load_cleaned_tables(spark, data_dir))


def nearest_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each artwork the quarter of its nearest address within 250 metres."""
    return street_art.find_nearest_addresses(*load_cleaned_tables(spark, data_dir))


def artwork_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster artworks into connected components, using the wide margin.

    The clusters identify ensembles and sculpture routes.
    """
    artworks = get_artwork_points(read_table(spark, data_dir, "street_artworks"))
    return street_art.cluster_artworks(artworks)


def quarter_fill_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing quarters by breadth-first propagation through neighbouring addresses."""
    return street_art.impute_quarters(
        get_address_points(read_table(spark, data_dir, "city_addresses"))
    )


def geo_reject_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine rejected addresses and artworks, and report their missing or invalid values."""
    return jobs.quarantine_rejects(
        read_table(spark, data_dir, "city_addresses"),
        read_table(spark, data_dir, "street_artworks"),
        output or create_scratch_dir(spark, "rejects"),
    )
