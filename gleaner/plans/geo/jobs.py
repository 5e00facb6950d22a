"""Build the SQL views ``addresses``, ``artworks`` and ``matches`` from the register CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.operators import registers, street_art
from gleaner.sources.delimited import read_csv
from gleaner.sources.tables import replace_table

# Read as strings and parsed during cleaning; schema inference would accept a year such as "1973.0".
ARTWORK_TEXT_COLUMNS = ("naam", "bouwjaar", "latitude", "longitude")


def load_addresses(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read the address CSV as strings, clean it and register the ``addresses`` view."""
    raw_df = read_csv(spark, path, multiline=multiline, id_column="address_id")
    return _register_temp_view(registers.get_address_points(raw_df), "addresses")


def load_artworks(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read the artwork CSV with schema inference, clean it and register the ``artworks`` view."""
    raw_df = read_csv(
        spark,
        path,
        infer_types=True,
        text_columns=ARTWORK_TEXT_COLUMNS,
        multiline=multiline,
        id_column="artwork_id",
    )
    return _register_temp_view(registers.get_artwork_points(raw_df), "artworks")


def register_views(
    artworks: DataFrame,
    addresses: DataFrame,
    margin: float = street_art.MARGIN,
    cache: bool = False,
) -> DataFrame:
    """Register the cleaned tables and their ``matches`` as temporary views.

    Returns the matches (``naam``, ``quarter``, ``jaar``). Set ``cache`` to cache all three views
    for repeated queries.
    """
    counts = street_art.count_artworks_per_quarter(
        artworks, addresses, "naam", margin=margin
    )
    matches = counts.drop("n_artworks")
    for name, df in {
        "artworks": artworks,
        "addresses": addresses,
        "matches": matches,
    }.items():
        _register_temp_view(df.cache() if cache else df, name)
    return matches


def run_sql_query(artworks: DataFrame, addresses: DataFrame, query: str) -> DataFrame:
    """Run a Spark SQL query against the ``artworks``, ``addresses`` and ``matches`` views."""
    register_views(artworks, addresses)
    return artworks.sparkSession.sql(query)


def quarantine_rejects(
    addresses: DataFrame, artworks: DataFrame, output: str
) -> DataFrame:
    """Write rejected raw rows under ``output`` and return one row per missing or invalid value."""

    def quarantine(rejected_df: DataFrame, source: str) -> DataFrame:
        quarantined_df = replace_table(rejected_df, f"{output}/{source}_rejects")
        row_id = F.col(f"{source}_id").cast("bigint").alias("row_id")
        return quarantined_df.select(
            F.lit(source).alias("source"), row_id, F.inline("faults")
        )

    return quarantine(
        registers.get_rejected_addresses(addresses), "address"
    ).unionByName(quarantine(registers.get_rejected_artworks(artworks), "artwork"))


def _register_temp_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df
