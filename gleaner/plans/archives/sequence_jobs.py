"""Jobs for archive records stored in splittable SequenceFiles, one record per key-value pair."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import AccumulatorParam
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from gleaner.operators.ranking import number_rows
from gleaner.operators.records import (
    SUMMARY_COLUMNS,
    audit_integrity,
    corruption_report,
    parse_binary_records,
    with_digests,
)
from gleaner.sources.archives import list_archives, unpack_archives
from gleaner.sources.blocks import EMPTY_LINE
from gleaner.sources.sequence_files import (
    read_sequence_files,
    serialize_pair,
    write_sequence_files,
)
from gleaner.storage import materialize

# Target archive bytes per SequenceFile, and the estimated cost of opening an archive, in bytes.
TARGET_FILE_BYTES = 32 << 20
_FILE_OPEN_COST_BYTES = 16 << 10


def read_sequence_file_records(spark: SparkSession, pattern: str) -> DataFrame:
    """Parse each SequenceFile value into a record with its file, key and ``readable`` flag."""
    return with_digests(parse_binary_records(read_sequence_files(spark, pattern)))


def summarize_sequence_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return each record's file, key, URL, payload length and media type."""
    records = read_sequence_file_records(spark, pattern)
    return records.select("seq_file", "record_key", "readable", *SUMMARY_COLUMNS)


def audit_sequence_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Validate each record's digests, URI and headers, reporting the results by file and key."""
    records = read_sequence_file_records(spark, pattern)
    return audit_integrity(records, "seq_file", "record_key", "readable")


def convert_archives(spark: SparkSession, pattern: str, output: str) -> DataFrame:
    """Convert archives to SequenceFiles in the new directory ``output``, and read them back.

    ``output/pairs`` contains an exact copy of every readable record, keyed by its offset in the
    uncompressed archive. Small archives share a file, where key 0 marks the start of each one.
    ``output/sources`` maps each archive to its file ``number`` and 1-based position (``place``,
    null if it has no records). ``output/damaged_files`` lists partially readable archives.
    """
    archives, n_files = _assign_files(list_archives(spark, pattern))
    partitioned = archives.repartitionById(n_files, F.col("number").cast("int"))
    record_bytes = F.concat("header", "block", F.lit(EMPTY_LINE))
    entries = unpack_archives(partitioned.sortWithinPartitions("file_path")).select(
        *serialize_pair(F.col("record_offset"), record_bytes),
        corruption_report().alias("damage"),
        F.when(
            F.col("header").isNull() & (F.col("record_offset") == 0), F.col("file_path")
        ),
    )
    # Each accumulator holds at most one entry per input file. Sets make task retries idempotent.
    corrupt_acc, empty_acc = (
        spark.sparkContext.accumulator(set(), _SetAccumulatorParam()) for _ in range(2)
    )

    def extract_pairs(rows: Iterable[Row]) -> Iterator[tuple[bytes, bytes]]:
        for key, value, corruption, empty_archive_path in rows:
            if value:
                yield key, value
            if corruption:
                corrupt_acc.add({tuple(corruption)})
            if empty_archive_path:
                empty_acc.add({(empty_archive_path, True)})

    write_sequence_files(
        spark, entries.rdd.mapPartitions(extract_pairs), f"{output}/pairs"
    )
    reports = spark.createDataFrame(
        sorted(corrupt_acc.value), entries.schema["damage"].dataType
    )
    reports.write.json(f"{output}/damaged_files")

    empty_archives = spark.createDataFrame(
        sorted(empty_acc.value), "file_path string, empty boolean"
    )
    has_records = F.col("empty").isNull()
    archive_index = F.count_if(has_records).over(
        Window.partitionBy("number").orderBy("file_path")
    )
    sources = archives.join(empty_archives, "file_path", "left").withColumn(
        "place", F.when(has_records, archive_index)
    )
    sources.select("file_path", "number", "place").write.parquet(f"{output}/sources")
    return read_converted_records(spark, output)


def read_converted_records(spark: SparkSession, output: str) -> DataFrame:
    """Read converted records like ``read_sequence_file_records``, with the source ``file_path``."""
    file_number = F.substring_index("seq_file", "-", -1).cast("bigint")
    pairs = _with_archive_index(read_sequence_files(spark, f"{output}/pairs"))
    records = with_digests(parse_binary_records(pairs)).withColumn(
        "number", file_number
    )
    # Safe to broadcast: one row per archive, no larger than Spark's in-memory file listing.
    sources = F.broadcast(spark.read.parquet(f"{output}/sources"))
    return records.join(sources, ["number", "place"]).drop("number", "place")


def _assign_files(archives: DataFrame) -> tuple[DataFrame, int]:
    """Assign each archive a SequenceFile ``number``; return the assignments and the file count."""
    n_tasks = 2 * archives.sparkSession.sparkContext.defaultParallelism
    numbered = number_rows(
        materialize(archives.coalesce(n_tasks)), ["file_path"], "number", start=0
    )
    n_archives, total_bytes = numbered.agg(
        F.count("*"), F.sum(F.col("length") + _FILE_OPEN_COST_BYTES)
    ).first()
    n_files = (
        min(n_archives, max(n_tasks, math.ceil(total_bytes / TARGET_FILE_BYTES)))
        if n_archives
        else 1
    )
    return numbered.withColumn("number", F.col("number") % n_files), n_files


def _with_archive_index(pairs: DataFrame) -> DataFrame:
    """Add ``place``, the 1-based index of each scanned pair's archive within its SequenceFile.

    A first pass counts archive starts per input split, so no task has to read a whole file.
    """
    pairs = pairs.withColumn("split", F.input_file_block_start())
    split_keys = ["seq_file", "split"]
    start_counts = pairs.groupBy(split_keys).agg(
        F.count_if(F.col("record_key") == 0).alias("n")
    )
    preceding_starts = F.sum("n").over(
        Window.partitionBy("seq_file").orderBy("split")
    ) - F.col("n")
    index_offsets = materialize(
        start_counts.select(*split_keys, preceding_starts.alias("place"))
    )
    pairs_with_offsets = pairs.join(F.broadcast(index_offsets), split_keys).drop(
        "split"
    )

    def add_running_count(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cumulative_starts = [0]
        for batch in batches:
            cumulative_starts = cumulative_starts[-1] + np.cumsum(
                batch["record_key"].to_numpy() == 0
            )
            archive_index = pa.array(batch["place"].to_numpy() + cumulative_starts)
            yield batch.drop_columns("place").append_column("place", archive_index)

    return pairs_with_offsets.mapInArrow(
        add_running_count, pairs_with_offsets.schema.toNullable()
    )


class _SetAccumulatorParam(AccumulatorParam):
    def zero(self, value: set) -> set:
        return set()

    def addInPlace(self, acc: set, other: set) -> set:
        acc |= other
        return acc
