"""Pipeline stages from the raw registers to matched points, each exposed as a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from gleaner.operators import cleaning, registers, street_art
from gleaner.plans.geo import jobs
from gleaner.plans.geo.inputs import load_cleaned_tables
from gleaner.sources.tables import read_table

NAMES_AND_STREETS_PER_QUARTER = """
    SELECT quarter, n_streets, n_names, jaar
    FROM (SELECT quarter, count(DISTINCT street) AS n_streets FROM addresses GROUP BY quarter)
    JOIN (SELECT quarter, count(naam) AS n_names, min(jaar) AS jaar FROM matches GROUP BY quarter)
    USING (quarter)
"""


def renamed_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename the raw address columns used in cleaning."""
    raw_df = read_table(spark, data_dir, "city_addresses")
    return cleaning.select_and_cast(raw_df, registers.ADDRESS_COLUMNS)


def parsed_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse address coordinates as numbers, using 0 for unparseable values."""
    return registers.parse_addresses(read_table(spark, data_dir, "city_addresses"))


def located_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses whose coordinates are both non-zero."""
    return cleaning.drop_invalid_points(parsed_addresses(spark, data_dir))


def addresses_in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the coordinates of valid addresses from RD New to WGS 84."""
    addresses = registers.get_address_points(
        read_table(spark, data_dir, "city_addresses")
    )
    return addresses.select("address_id", "x", "y", "lat", "lon")


def parsed_artworks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse artwork years and coordinates as numbers, using null for unparseable values."""
    return registers.parse_artworks(read_table(spark, data_dir, "street_artworks"))


def located_artworks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artworks that have a year and both coordinates."""
    return registers.get_complete_artworks(
        read_table(spark, data_dir, "street_artworks")
    )


def artworks_in_metres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the coordinates of valid artworks from WGS 84 to RD New."""
    artworks = registers.get_artwork_points(
        read_table(spark, data_dir, "street_artworks")
    )
    return artworks.select("artwork_id", "lat", "lon", "x", "y")


def oldest_year_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest artwork year per quarter, unsorted, using the wide margin."""
    cleaned_tables = load_cleaned_tables(spark, data_dir)
    return street_art.count_artworks_per_quarter(
        *cleaned_tables, margin=street_art.WIDE_MARGIN
    ).drop("n_artworks")


def names_and_streets_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streets and artwork names for each quarter with artworks, using the SQL views."""
    return jobs.run_sql_query(
        *load_cleaned_tables(spark, data_dir), NAMES_AND_STREETS_PER_QUARTER
    )
