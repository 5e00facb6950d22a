"""Shared inputs for the street art queries."""

from pyspark.sql import DataFrame, SparkSession

from gleaner.operators.registers import get_address_points, get_artwork_points
from gleaner.sources.tables import read_table


def load_cleaned_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the cleaned artwork and address DataFrames."""
    return (
        get_artwork_points(read_table(spark, data_dir, "street_artworks")),
        get_address_points(read_table(spark, data_dir, "city_addresses")),
    )
