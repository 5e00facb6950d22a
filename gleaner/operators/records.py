"""Parse WARC frames (see ``gleaner.sources.archives``) into records and integrity reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.functions.headers import (
    HEADER_TERMINATOR,
    WARC_HEADER_PATTERN,
    digest_matches,
    header_value,
    media_type,
)
from gleaner.functions.text import decode_utf8
from gleaner.functions.urls import is_uri
from gleaner.operators.layout import evaluate_once

# Maximum header sizes that pass the audit, including the terminating blank line.
MAX_RECORD_HEADER_BYTES = 8192
MAX_HTTP_HEADER_BYTES = 32768

RECORD_COLUMNS = (
    "file_path",
    "record_offset",
    "warc_type",
    "url",
    "content_type",
    "warc_header",
    "http_header",
    "payload",
)
SUMMARY_COLUMNS = ("url", "length", "mime")


def with_record_fields(frames: DataFrame) -> DataFrame:
    """Add the fields parsed from ``header`` and ``block``. Spark prunes any that are unused.

    ``warc_header`` and ``http_header`` are strings, and ``content_type`` comes from the latter.
    Without an HTTP header, ``payload`` is the whole block, and ``length`` and ``mime`` are null.
    """
    warc_header = decode_utf8(F.col("header"))
    available_bytes = F.octet_length("block")
    prefix_bytes = F.octet_length(
        F.substring_index(F.col("block").cast("string"), HEADER_TERMINATOR, 1)
    )
    is_http = header_value(warc_header, "Content-Type").startswith("application/http")
    with_header_size = evaluate_once(
        frames,
        http_header_bytes=F.when(
            is_http & (prefix_bytes < available_bytes),
            prefix_bytes + len(HEADER_TERMINATOR),
        ),
    )

    http_header_bytes = F.col("http_header_bytes")
    http_header = decode_utf8(F.substring("block", F.lit(1), http_header_bytes))
    content_type = header_value(http_header, "Content-Type")
    return with_header_size.withColumns(
        {
            "warc_header": warc_header,
            "warc_type": header_value(warc_header, "WARC-Type"),
            "url": header_value(warc_header, "WARC-Target-URI"),
            "http_header": http_header,
            "content_type": content_type,
            "mime": media_type(content_type),
            "payload": F.substr("block", F.coalesce(http_header_bytes, F.lit(0)) + 1),
            "length": (F.col("block_bytes") - http_header_bytes).cast("bigint"),
        }
    )


def parse_readable_records(frames: DataFrame) -> DataFrame:
    """Parse the records that precede the first corruption in each file."""
    return with_record_fields(frames.filter(F.col("header").isNotNull()))


def corruption_report() -> Column:
    """Return the path, failure offset and reason for a corrupt file's last frame, else null."""
    report = F.struct(
        "file_path",
        F.col("record_offset").alias("readable_bytes"),
        F.col("damage").alias("reason"),
    )
    return F.when(F.col("damage").isNotNull(), report)


def parse_binary_records(df: DataFrame, input_col: str = "record") -> DataFrame:
    """Parse the leading record in binary ``input_col``, adding its fields and a ``readable`` flag.

    The fields are null unless that record is complete and well-formed.
    """
    data = F.col(input_col)
    prefix_bytes = F.octet_length(
        F.substring_index(data.cast("string"), HEADER_TERMINATOR, 1)
    )
    with_header = evaluate_once(
        df, header=F.substring(data, F.lit(1), prefix_bytes + len(HEADER_TERMINATOR))
    )
    valid_header = F.regexp_extract(
        decode_utf8(F.col("header")), f"^{WARC_HEADER_PATTERN}", 0
    )
    content_length = header_value(valid_header, "Content-Length")
    with_block_size = evaluate_once(
        with_header,
        block_bytes=F.regexp_extract(content_length, r"^[0-9]+\z", 0).try_cast("int"),
    )

    block_start = F.octet_length("header") + 1
    trailer = F.substring(
        data, F.try_add(block_start, "block_bytes"), F.lit(len(HEADER_TERMINATOR))
    )
    is_readable = trailer.eqNullSafe(F.lit(HEADER_TERMINATOR.encode()))
    frames = with_block_size.withColumns(
        {
            "readable": is_readable,
            "header": F.when(is_readable, F.col("header")),
            "block": F.when(
                is_readable, F.substring(data, block_start, F.col("block_bytes"))
            ),
        }
    )
    return with_record_fields(frames)


def to_crawl_records(records: DataFrame, crawl: Column) -> DataFrame:
    """Convert records to the ``crawl_records`` table schema, labelled with ``crawl``.

    ``record_id`` is a hash of the record's file path and offset, so it is stable across runs.
    """
    warc_header = F.col("warc_header")
    http_header = F.col("http_header")
    status = F.regexp_extract_all(http_header, F.lit(r"^HTTP/[0-9.]+ +([0-9]{3})\b"), 1)
    return records.select(
        F.xxhash64("file_path", "record_offset").alias("record_id"),
        crawl.alias("crawl"),
        "warc_type",
        F.try_to_timestamp(header_value(warc_header, "WARC-Date")).alias("fetched_at"),
        "url",
        header_value(warc_header, "WARC-IP-Address").alias("ip_address"),
        F.get(status, 0).cast("int").alias("http_status"),
        "content_type",
        header_value(http_header, "Location").alias("redirect_to"),
        "payload",
    )


def with_digests(records: DataFrame) -> DataFrame:
    """Add ``block_sha1`` and ``payload_sha1`` to untruncated records, like the archive reader."""
    return records.withColumns(
        {"block_sha1": F.sha1("block"), "payload_sha1": F.sha1("payload")}
    )


def audit_integrity(records: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
    """Validate each record's block and payload digests, target URI and header sizes.

    Requires the computed digest columns. Returns ``passthrough_cols`` and one flag per check,
    which is null if the value is undeclared or unreadable.
    """

    def verify_digest(header_name: str, digest_col: str) -> Column:
        return digest_matches(
            header_value(F.col("warc_header"), header_name), F.col(digest_col)
        )

    sizes_ok = (F.octet_length("header") <= MAX_RECORD_HEADER_BYTES) & (
        F.coalesce("http_header_bytes", F.lit(0)) <= MAX_HTTP_HEADER_BYTES
    )
    return records.select(
        *passthrough_cols,
        verify_digest("WARC-Block-Digest", "block_sha1").alias("block_digest_ok"),
        verify_digest("WARC-Payload-Digest", "payload_sha1").alias("payload_digest_ok"),
        is_uri(F.col("url")).alias("uri_ok"),
        sizes_ok.alias("header_size_ok"),
    )


def file_health(frames: DataFrame) -> DataFrame:
    """Summarize each file's readable records and bytes, with a ``damaged`` flag and ``reason``."""
    warc_type = header_value(decode_utf8(F.col("header")), "WARC-Type")
    return (
        frames.groupBy("file_path", "damage")
        .agg(
            F.count("header").alias("n_records"),
            F.count_if(warc_type == "response").alias("n_responses"),
            F.max("record_offset").alias("readable_bytes"),
        )
        # Two stages, since a string max over all frames would force sort-based aggregation.
        .groupBy("file_path")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.sum("n_responses").alias("n_responses"),
            F.max("readable_bytes").alias("readable_bytes"),
            F.max("damage").isNotNull().alias("damaged"),
            F.max("damage").alias("reason"),
        )
    )
