"""Read plain or compressed WARC, WAT and WET files into a DataFrame of frames.

A frame is one unparsed record: ``file_path``, ``record_offset`` (in the uncompressed file),
``header``, the part of the ``block`` that the job requested, and the full block size
``block_bytes``. Each file ends with a sentinel frame that has no header. Its offset is the number
of readable bytes, and its ``damage`` is the reason reading stopped early, or null.
``gleaner.operators.records`` parses frames into records.
"""

import io
import logging
import posixpath
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing
from typing import BinaryIO
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gleaner.functions.headers import HEADER_TERMINATOR
from gleaner.sources.blocks import BlockFilter, whole_blocks
from gleaner.sources.feeds import FILES_PER_BATCH, file_stream_reader
from gleaner.sources.framing import DamagedArchive, Frame, read_frames
from gleaner.sources.stores import (
    resolve_arrow_path,
    is_arrow_accessible,
    get_filesystem_settings,
)
from gleaner.storage import glob_escape, resolve_hadoop_path

BATCH_BYTES = 8 << 20

_FRAME_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "record_offset": pa.int64(),
        "header": pa.binary(),
        "block": pa.binary(),
        "block_bytes": pa.int64(),
        "block_sha1": pa.string(),
        "payload_sha1": pa.string(),
        "damage": pa.string(),
    }
)
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_HIDDEN_ARCHIVE_GLOB = "[_.]*.{warc,wat,wet,gz,bz2}"
_READ_BUFFER_BYTES = 8 << 20


def read_archives(
    spark: SparkSession,
    pattern: str,
    strict: bool = False,
    keep: BlockFilter = whole_blocks,
) -> DataFrame:
    """Read frames from all files that match a glob pattern or are under a directory."""
    return unpack_archives(list_archives(spark, pattern), strict, keep)


def stream_archives(
    spark: SparkSession,
    pattern: str,
    files_per_batch: int = FILES_PER_BATCH,
    keep: BlockFilter = whole_blocks,
) -> DataFrame:
    """Streaming version of ``read_archives`` that processes each new file once."""
    reader = (
        file_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_LISTING_SCHEMA)
    )
    listing_df = reader.option("recursiveFileLookup", True).load(pattern)
    return unpack_archives(_select_file_columns(listing_df, pattern), keep=keep)


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List files and their ``length`` for ``unpack_archives``, bin-packed into tasks by size.

    Spark skips empty files and those named ``_*`` or ``.*``, which denote in-progress writes.
    A warning is logged for each such hidden archive in the same directory as a listed file.
    """
    listing_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(pattern)
    )
    for directory in sorted(
        {unquote(posixpath.dirname(file)) for file in listing_df.inputFiles()}
    ):
        filesystem, hidden_glob = resolve_hadoop_path(
            spark, f"{glob_escape(directory)}/{_HIDDEN_ARCHIVE_GLOB}"
        )
        for status in filesystem.globStatus(hidden_glob) or ():
            logging.getLogger(__name__).warning(
                "%s is hidden and is not read", status.getPath()
            )
    return _select_file_columns(listing_df, pattern)


def unpack_archives(
    files_df: DataFrame,
    strict: bool = False,
    keep: BlockFilter = whole_blocks,
    digests: bool = False,
) -> DataFrame:
    """Read frames from each row's archive, using ``content`` if present and ``file_path`` if not.

    Tasks stream their files, so neither file size nor record size is limited by memory.
    ``keep`` selects the part of each block to return, and ``digests`` adds the SHA-1 of the full
    block and of its payload. A corrupt file is logged and read up to the point of corruption, or
    fails the job if ``strict`` is set. A selected part too large for a row always fails the job.
    """
    settings = get_filesystem_settings(files_df.sparkSession)

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_batches(
            frame
            for batch in batches
            for index, path in enumerate(batch["file_path"].to_pylist())
            for frame in _read_file_frames(
                path, _open(batch, index, settings), strict, keep, digests
            )
        )

    input_df = files_df.select(
        [name for name in ("file_path", "content") if name in files_df.columns]
    )
    frames_df = input_df.mapInArrow(unpack_batches, from_arrow_schema(_FRAME_SCHEMA))
    return frames_df if digests else frames_df.drop("block_sha1", "payload_sha1")


def _select_file_columns(listing_df: DataFrame, pattern: str) -> DataFrame:
    """Prune ``content`` where possible, so tasks stream the files instead of Spark loading them.

    If only Hadoop can access the filesystem, Spark loads each file in full and fails above 2 GiB.
    """
    spark = listing_df.sparkSession
    file_path = F.col("_metadata.file_path").alias("file_path")
    if is_arrow_accessible(
        resolve_hadoop_path(spark, pattern)[1].toString(),
        get_filesystem_settings(spark),
    ):
        return listing_df.select(file_path, "length")
    return listing_df.select(file_path, "length", "content")


def _open(batch: pa.RecordBatch, index: int, settings: Mapping[str, str]) -> BinaryIO:
    if "content" in batch.schema.names:
        return pa.BufferReader(batch["content"][index].as_buffer())
    filesystem, path = resolve_arrow_path(batch["file_path"][index].as_py(), settings)
    return io.BufferedReader(filesystem.open_input_file(path), _READ_BUFFER_BYTES)


def _read_file_frames(
    path: str, stream: BinaryIO, strict: bool, keep: BlockFilter, digests: bool
) -> Iterator[tuple]:
    offset, error_reason = 0, None
    with closing(stream):
        try:
            for frame in read_frames(path, stream, keep, digests):
                yield path, offset, *frame, None
                offset += len(frame.header) + frame.block_bytes + len(HEADER_TERMINATOR)
        except DamagedArchive as error:
            error_reason = str(error)
            message = f"{path} is damaged at byte {offset}: {error_reason}"
            if strict:
                raise DamagedArchive(message) from error
            logging.getLogger(__name__).warning(message)
    yield path, offset, *[None] * len(Frame._fields), error_reason


def _to_batches(frames: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for frame in frames:
        path, _, header, block, *_ = frame
        buffer.append(frame)
        buffer_bytes += len(path) + (len(header) + len(block) if header else 0)
        if buffer_bytes >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=_FRAME_SCHEMA)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=_FRAME_SCHEMA)
