"""Incrementally update word counts from a text stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.operators.words import count_words
from gleaner.sources.merge_table import MergeTable
from gleaner.streaming.runner import UNTIL_EXHAUSTED, Schedule, run_batches


def word_counts_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the word counts table that ``track_word_counts`` maintains under ``output``."""
    return MergeTable(
        spark,
        f"{output}/word_counts",
        "word string, n bigint",
        lambda df: df.groupBy("word").agg(F.sum("n").alias("n")),
    )


def track_word_counts(
    lines: DataFrame, output: str, schedule: Schedule = UNTIL_EXHAUSTED
) -> DataFrame:
    """Add each micro-batch's word counts to the stored totals. Counts never expire."""
    counts = word_counts_table(lines.sparkSession, output)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        counts.merge(count_words(batch), batch_id)

    run_batches(lines.select("line"), merge_batch, output, schedule)
    return counts.read()
