"""Append-only Parquet tables partitioned by ``bucket`` and ``batch``."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append ``df``, which needs an integer ``bucket``. Replaying a batch writes duplicates."""
    batch_df = df.withColumn("batch", F.lit(batch_id)).hint("rebalance", "bucket")
    batch_df.write.mode("append").partitionBy("bucket", "batch").parquet(path)


def read_buckets(
    spark: SparkSession, path: str, schema: str, buckets: Collection[int] | None = None
) -> DataFrame:
    """Read rows with their ``batch``. If given, only ``buckets`` are listed; they must exist."""
    paths = (
        [path] if buckets is None else [f"{path}/bucket={bucket}" for bucket in buckets]
    )
    return (
        spark.read.schema(f"{schema}, batch bigint")
        .option("basePath", path)
        .parquet(*paths)
    )
