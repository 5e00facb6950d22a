"""Parse human-entered and machine-generated numeric strings without raising on invalid input.

Strings are validated by regex before casting, because each failed cast incurs the cost of an
exception inside Spark.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DUTCH_NUMBER_PREFIX_PATTERN = r"^-?(?=\.*+,?[0-9])[0-9.]*+(?:,[0-9]++)?"
_DECIMAL_PATTERN = (
    r"^ *+[+-]?(?:[0-9]++[.,]?[0-9]*+|[.,][0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def dutch_number(text: Column) -> Column:
    """Parse a leading number with dots as thousands separators and a decimal comma.

    ``1.234,5`` parses as 1234.5 and ``12 m`` as 12. Returns 0 for null or no numeric prefix.
    """
    digits = F.replace(
        F.regexp_substr(text, F.lit(_DUTCH_NUMBER_PREFIX_PATTERN)),
        F.lit("."),
        F.lit(""),
    )
    return F.coalesce(_commas_to_dots(digits).try_cast("double"), F.lit(0.0))


def comma_decimal(text: Column) -> Column:
    """Parse a finite number with a decimal comma or dot, allowing space padding, else null."""
    number = _commas_to_dots(text).try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def whole_number(text: Column) -> Column:
    """Parse an optionally signed 32-bit integer, allowing space padding, else null."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def wilson_interval(
    successes: Column, trials: Column, z: float
) -> tuple[Column, Column]:
    """Return the Wilson score interval, with an exact bound when the proportion is 0 or 1."""
    centre = successes + z * z / 2
    margin = z * F.sqrt(successes * ((trials - successes) / trials) + z * z / 4)
    denominator = trials + z * z
    return (
        F.when(successes == 0, 0.0).otherwise((centre - margin) / denominator),
        F.when(successes == trials, 1.0).otherwise((centre + margin) / denominator),
    )


def _commas_to_dots(text: Column) -> Column:
    return F.replace(text, F.lit(","), F.lit("."))
