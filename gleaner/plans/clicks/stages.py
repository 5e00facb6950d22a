"""Preprocessing stages that prepare clicks for a model, each exposed as its own table."""

from pyspark.sql import DataFrame, SparkSession

from gleaner.operators import clicks
from gleaner.plans.clicks.inputs import click_sets
from gleaner.plans.clicks.queries import function_index
from gleaner.sources.tables import read_table


def recoded_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all training and validation clicks with actions recoded to the three types."""
    return clicks.recode_actions(clicks.union_click_sets(*click_sets(spark, data_dir)))


def function_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index of each job function in the training clicks, without storing it."""
    index = clicks.fit_function_index(read_table(spark, data_dir, "job_clicks_train"))
    return index.drop("n_clicks")


def indexed_validation_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the job function index to the validation clicks, dropping unseen functions."""
    validation = read_table(spark, data_dir, "job_clicks_val")
    indexed = clicks.apply_function_index(validation, function_index(spark, data_dir))
    return indexed.select("click_id", "function_name", "function_index")
