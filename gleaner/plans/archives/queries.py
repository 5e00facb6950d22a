"""Queries over the archives in the ``warc_files`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.operators.crawl_contents import get_top_words_per_country
from gleaner.operators.layout import repartition_if_needed
from gleaner.operators.records import (
    to_crawl_records,
    audit_integrity,
    parse_readable_records,
)
from gleaner.plans.archives.jobs import quarantine_damaged
from gleaner.sources import blocks
from gleaner.sources.archives import unpack_archives
from gleaner.sources.tables import read_table
from gleaner.storage import create_scratch_dir


def warc_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the digests, target URI and header sizes of every readable record."""
    frames = _load_frames(spark, data_dir, blocks.http_headers, digests=True)
    return audit_integrity(parse_readable_records(frames), "file_path", "record_offset")


def warc_file_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report how much of each archive is readable, and list corrupt files for quarantine."""
    output = output or create_scratch_dir(spark, "file-health")
    return quarantine_damaged(
        _load_frames(spark, data_dir, blocks.no_blocks), output
    ).drop("reason")


def crawl_top_words_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most frequent words per country in the crawl's plain-text records."""
    records = parse_readable_records(_load_frames(spark, data_dir, blocks.plain_texts))
    return get_top_words_per_country(
        records, read_table(spark, data_dir, "country_tlds")
    )


def archived_crawl_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert archives to crawl_records rows, labelled by each file's top-level directory."""
    records = parse_readable_records(_load_frames(spark, data_dir, blocks.whole_blocks))
    return to_crawl_records(records, F.substring_index("file_path", "/", 1))


def _load_frames(
    spark: SparkSession,
    data_dir: str,
    block_filter: blocks.BlockFilter,
    digests: bool = False,
) -> DataFrame:
    files = repartition_if_needed(read_table(spark, data_dir, "warc_files"))
    return unpack_archives(files, keep=block_filter, digests=digests)
