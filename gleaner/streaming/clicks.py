"""Incrementally update the candidate-by-vacancy ratings used for model training."""

from pyspark.sql import DataFrame, SparkSession

from gleaner.operators.clicks import (
    PAIR_RATINGS_SCHEMA,
    add_pair_ratings,
    compute_pair_ratings,
)
from gleaner.sources.merge_table import MergeTable
from gleaner.streaming.runner import UNTIL_EXHAUSTED, Schedule, run_batches


def ratings_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the ratings table that ``track_ratings`` maintains under ``output``."""
    return MergeTable(spark, f"{output}/ratings", PAIR_RATINGS_SCHEMA, add_pair_ratings)


def track_ratings(
    clicks: DataFrame,
    history: DataFrame,
    output: str,
    schedule: Schedule = UNTIL_EXHAUSTED,
) -> DataFrame:
    """Seed the ratings from ``history`` on the first run only, then merge in streamed clicks."""
    ratings = ratings_table(clicks.sparkSession, output)
    ratings.merge(compute_pair_ratings(history), 0)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        ratings.merge(compute_pair_ratings(batch), batch_id + 1)

    run_batches(clicks.drop("click_id", "function_name"), merge_batch, output, schedule)
    return ratings.read()
