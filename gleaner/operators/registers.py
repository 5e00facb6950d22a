"""Clean the raw exports of a Dutch address register and a street art register.

Both are converted to points with coordinates in RD New metres (``x``, ``y``) and WGS 84 degrees
(``lat``, ``lon``). Distances are always computed in metres.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.functions.coordinates import rd_to_wgs84, wgs84_to_rd
from gleaner.functions.numbers import comma_decimal, dutch_number, whole_number
from gleaner.operators.cleaning import (
    drop_invalid_points,
    is_usable_coordinate,
    parse_comma_decimals,
    parse_dutch_numbers,
    parse_integers,
    select_and_cast,
)
from gleaner.operators.layout import evaluate_once

ADDRESS_COLUMNS = {
    "address_id": ("address_id", "bigint"),
    "street": ("straat", "string"),
    "quarter": ("wijk_oms", "string"),
    "x": ("x_coord", "string"),
    "y": ("y_coord", "string"),
}
ARTWORK_COLUMNS = {
    "artwork_id": ("artwork_id", "bigint"),
    "naam": ("naam", "string"),
    "bouwjaar": ("bouwjaar", "string"),
    "lat": ("latitude", "string"),
    "lon": ("longitude", "string"),
}


def parse_addresses(raw_df: DataFrame) -> DataFrame:
    """Parse all addresses, defaulting unparseable coordinates to 0."""
    return parse_dutch_numbers(select_and_cast(raw_df, ADDRESS_COLUMNS), "x", "y")


def get_address_points(raw_df: DataFrame) -> DataFrame:
    """Return the addresses with valid ``x`` and ``y``, adding WGS 84 coordinates."""
    return drop_invalid_points(parse_addresses(raw_df)).withColumns(
        rd_to_wgs84("x", "y")
    )


def parse_artworks(raw_df: DataFrame) -> DataFrame:
    """Parse all artworks, setting unparseable years (``bouwjaar``) and coordinates to null."""
    artworks = parse_integers(select_and_cast(raw_df, ARTWORK_COLUMNS), "bouwjaar")
    return parse_comma_decimals(artworks, "lat", "lon")


def get_complete_artworks(raw_df: DataFrame) -> DataFrame:
    """Return the artworks with a valid year and coordinates, in WGS 84 only."""
    return parse_artworks(raw_df).dropna(subset=["bouwjaar", "lat", "lon"])


def get_artwork_points(raw_df: DataFrame) -> DataFrame:
    """Return the artworks with a valid year and position, adding RD New coordinates.

    The name (``naam``) may be missing.
    """
    return evaluate_once(get_complete_artworks(raw_df), **wgs84_to_rd("lat", "lon"))


def get_rejected_addresses(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that ``get_address_points`` drops, with their errors in ``faults``."""
    parsers = {"x_coord": dutch_number, "y_coord": dutch_number}
    return _rejects(raw_df, parsers, is_usable_coordinate)


def get_rejected_artworks(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that ``get_artwork_points`` drops, with their errors in ``faults``."""
    parsers = {
        "bouwjaar": whole_number,
        "latitude": comma_decimal,
        "longitude": comma_decimal,
    }
    return _rejects(raw_df, parsers, F.isnotnull)


def _rejects(
    raw_df: DataFrame, parsers: Mapping[str, Callable], is_valid: Callable
) -> DataFrame:
    """Return the rows that fail validation.

    Adds ``faults``, an array of structs with ``bad_column``, ``reason`` and ``raw_value``.
    """

    def is_invalid(col_name: str) -> Column:
        return ~is_valid(F.col("parsed")[col_name])

    def build_error(col_name: str) -> Column:
        value = F.nullif(F.col(col_name), F.lit(""))
        reason = F.when(value.isNull(), "missing").otherwise("invalid")
        fields = (
            F.lit(col_name).alias("bad_column"),
            reason.alias("reason"),
            value.alias("raw_value"),
        )
        return F.when(is_invalid(col_name), F.struct(*fields))

    parsed = F.struct(
        *(parse(F.col(col_name)).alias(col_name) for col_name, parse in parsers.items())
    )
    return (
        evaluate_once(raw_df, parsed=parsed)
        .filter(reduce(or_, map(is_invalid, parsers)))
        .withColumn("faults", F.array_compact(F.array(*map(build_error, parsers))))
        .drop("parsed")
    )
