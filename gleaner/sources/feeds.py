"""File and socket sources for Structured Streaming."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

FILES_PER_BATCH = 1000


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader that reads each file once, up to ``files_per_batch`` per trigger."""
    # By default, Spark silently ignores files more than a week older than the newest one.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", files_per_batch)


def stream_lines(
    spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream ``line`` and ``received_at`` from ``socket://host:port`` or a text file directory.

    For files, ``received_at`` is the micro-batch timestamp, which is preserved across restarts.
    Sockets aren't replayable, so a job that must survive restarts needs a file source.
    """
    address = urlsplit(source)
    if address.scheme == "socket":
        reader = spark.readStream.format("socket").option("includeTimestamp", True)
        return reader.load(host=address.hostname, port=address.port).toDF(
            "line", "received_at"
        )
    lines_df = file_stream_reader(spark, files_per_batch).text(source)
    return lines_df.select(
        F.col("value").alias("line"), F.current_timestamp().alias("received_at")
    )
