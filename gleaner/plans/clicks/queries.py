"""Queries over ``job_clicks_train`` and ``job_clicks_val``.

Actions are recoded to three types: 2 (click), 4 (application started), 6 (application completed).
"""

from pyspark.sql import DataFrame, SparkSession

from gleaner.operators import clicks
from gleaner.plans.clicks.jobs import store_function_index
from gleaner.sources.tables import read_table
from gleaner.storage import create_scratch_dir


def action_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute action weights from the training clicks, relative to a completed application."""
    return clicks.compute_action_weights(
        read_table(spark, data_dir, "job_clicks_train")
    )


def function_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index the training set's job functions by descending frequency, and store the index."""
    train = read_table(spark, data_dir, "job_clicks_train")
    return store_function_index(train, output or create_scratch_dir(spark, "index"))
