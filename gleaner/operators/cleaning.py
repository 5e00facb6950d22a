"""Cleaning transformations that convert a raw export into a typed table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.functions.numbers import (
    comma_decimal,
    dutch_number,
    is_finite,
    whole_number,
)
from gleaner.operators.layout import evaluate_once


def select_and_cast(df: DataFrame, columns: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Select, rename and cast columns, given as ``{new name: (old name, type)}``.

    Empty strings and values that cannot be cast become null.
    """

    def cast_column(source: str, data_type: str) -> Column:
        value = F.col(source).try_cast(data_type)
        return F.nullif(value, F.lit("")) if data_type == "string" else value

    return df.select(
        *(cast_column(*spec).alias(name) for name, spec in columns.items())
    )


def parse_dutch_numbers(df: DataFrame, *col_names: str) -> DataFrame:
    """Parse the leading Dutch-formatted number in each given string column, defaulting to 0."""
    return evaluate_once(df, **{name: dutch_number(F.col(name)) for name in col_names})


def parse_comma_decimals(df: DataFrame, *col_names: str) -> DataFrame:
    """Parse string columns as decimal-comma numbers. Invalid values become null."""
    return evaluate_once(df, **{name: comma_decimal(F.col(name)) for name in col_names})


def parse_integers(df: DataFrame, *col_names: str) -> DataFrame:
    """Parse string columns as 32-bit integers. Invalid values become null."""
    return evaluate_once(df, **{name: whole_number(F.col(name)) for name in col_names})


def is_usable_coordinate(coordinate: Column) -> Column:
    """Check that a coordinate is finite and non-zero. Zero marks a value that failed to parse."""
    return (coordinate != 0) & is_finite(coordinate)


def drop_invalid_points(points: DataFrame) -> DataFrame:
    """Keep rows where ``x`` and ``y`` are both finite and non-zero."""
    return points.filter(
        is_usable_coordinate(F.col("x")) & is_usable_coordinate(F.col("y"))
    )
