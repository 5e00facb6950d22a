"""Jobs that load archive files into tables and quarantine corrupt files."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.operators.records import (
    RECORD_COLUMNS,
    SUMMARY_COLUMNS,
    to_crawl_records,
    corruption_report,
    file_health,
    parse_readable_records,
    with_record_fields,
)
from gleaner.sources import blocks
from gleaner.sources.archives import read_archives
from gleaner.sources.tables import replace_crawls, replace_table
from gleaner.storage import materialize, validate_output_paths


class LoadedArchives(NamedTuple):
    """Loaded archive records, plus the failure offset and reason for each corrupt file."""

    records: DataFrame
    damaged_files: DataFrame


def load_archives(
    spark: SparkSession,
    pattern: str,
    output: str,
    columns: Sequence[str] = RECORD_COLUMNS,
    strict: bool = False,
    keep: blocks.BlockFilter = blocks.whole_blocks,
) -> LoadedArchives:
    """Write the selected ``columns`` (headers and payload by default) of every readable record.

    Archives are read once and written to ``output/entries``, with an extra ``damage`` report row
    per corrupt file. The reports are also written to ``output/damaged_files``. With ``strict``, a
    corrupt file fails the job instead. The ``keep`` filter must retain the data ``columns`` needs.
    """
    entries_path = f"{output}/entries"
    reports_path = f"{output}/damaged_files"
    validate_output_paths(spark, pattern, entries_path, reports_path)
    frames = read_archives(spark, pattern, strict, keep)
    frames = frames.filter("header IS NOT NULL OR damage IS NOT NULL")
    entries = with_record_fields(frames).select(
        *columns, corruption_report().alias("damage")
    )
    stored_entries = replace_table(entries, entries_path)
    corrupt_files = stored_entries.filter("damage.reason IS NOT NULL").select(
        "damage.*"
    )
    corrupt_files.write.mode("overwrite").json(reports_path)
    return LoadedArchives(
        stored_entries.filter("damage.reason IS NULL").select(*columns), corrupt_files
    )


def summarize_archives(
    spark: SparkSession, pattern: str, output: str, strict: bool = False
) -> LoadedArchives:
    """Run ``load_archives``, keeping only each record's URL, payload length and media type."""
    return load_archives(
        spark, pattern, output, SUMMARY_COLUMNS, strict, blocks.http_headers
    )


def import_crawl(
    spark: SparkSession, pattern: str, crawl_label: str, data_dir: str
) -> DataFrame:
    """Import archives into the ``crawl_records`` table under ``crawl_label``.

    The table is partitioned by crawl, so reimporting a label overwrites only that partition.
    Corrupt files are logged and read up to the point of corruption. Returns the full table.
    """
    records = to_crawl_records(
        parse_readable_records(read_archives(spark, pattern)), F.lit(crawl_label)
    )
    return replace_crawls(records, f"{data_dir}/crawl_records.parquet")


def build_record_inventory(records: DataFrame) -> DataFrame:
    """Replace each record's payload with its size and SHA-256 hash, and drop the raw headers."""
    return (
        records.withColumn("payload_bytes", F.octet_length("payload").cast("bigint"))
        .withColumn("payload_sha256", F.sha2("payload", 256))
        .drop("warc_header", "http_header", "payload")
    )


def quarantine_damaged(frames: DataFrame, output: str) -> DataFrame:
    """List corrupt files and their errors in ``output/quarantine``; return every file's health."""
    health = materialize(file_health(frames))
    health.filter("damaged").drop("damaged").write.mode("overwrite").json(
        f"{output}/quarantine"
    )
    return health
