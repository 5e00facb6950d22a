"""Approximate quantiles of large groups, computed from bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERCENTILES = (50, 90, 99)
# The rank error of an estimate is at most the group size divided by this value.
ACCURACY = 2000


def approximate_quantiles(df: DataFrame, value_col: str, *group_cols: str) -> DataFrame:
    """Return the exact non-null count ``n`` and estimated ``p50``, ``p90``, ``p99`` per group."""
    estimates = F.percentile_approx(value_col, [p / 100 for p in PERCENTILES], ACCURACY)
    return df.groupBy(*group_cols).agg(
        F.count(value_col).alias("n"),
        *(estimates[i].alias(f"p{p}") for i, p in enumerate(PERCENTILES)),
    )
