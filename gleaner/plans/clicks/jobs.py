"""Persist the job function index so that all click datasets are encoded consistently."""

from pyspark.sql import DataFrame, SparkSession

from gleaner.operators.clicks import fit_function_index


def store_function_index(train: DataFrame, output: str) -> DataFrame:
    """Fit the index on the training clicks, write it under ``output`` and return it.

    Spark knows the stored index's size, so it can broadcast a small one to avoid shuffling clicks.
    """
    fit_function_index(train).write.mode("overwrite").parquet(
        f"{output}/function_index"
    )
    return load_function_index(train.sparkSession, output)


def load_function_index(spark: SparkSession, output: str) -> DataFrame:
    """Read the index written by ``store_function_index``."""
    schema = "function_name string, function_index int, n_clicks bigint"
    return spark.read.schema(schema).parquet(f"{output}/function_index")
