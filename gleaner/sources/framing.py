"""Split an archive's byte stream into records. Runs inside Spark tasks.

Record boundaries are known only from each record's ``Content-Length``, so this step is sequential.
Blocks of any size are streamed in chunks, and only the part that a job requests is buffered; see
``gleaner.sources.blocks``. All other record parsing is done with column expressions.
"""

import bz2
import re
import zlib
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial
from itertools import chain
from typing import BinaryIO, NamedTuple

from gleaner.functions.headers import WARC_HEADER_PATTERN
from gleaner.sources.blocks import (
    EMPTY_LINE,
    Digests,
    BlockFilter,
    header_field_getter,
    whole_blocks,
)

CHUNK_BYTES = 1 << 15
PIECE_BYTES = 1 << 20
# Spark and Arrow use 32-bit offsets for rows; this leaves headroom for the rest of the batch.
ROW_BYTES = (1 << 31) - (1 << 25)

_MAGIC = b"WARC/"
_HEADER = re.compile(WARC_HEADER_PATTERN.encode())
_CONTENT_LENGTH = header_field_getter("content-length")
_DECODERS = {
    ".gz": partial(zlib.decompressobj, zlib.MAX_WBITS | 16),
    ".bz2": bz2.BZ2Decompressor,
}


class DamagedArchive(Exception):
    """The archive is corrupt and can't be read any further. The message gives the reason."""


class RecordTooLarge(Exception):
    """The requested part of a valid record exceeds the row size limit. Always fails the job."""


class Frame(NamedTuple):
    """A record's header, the retained part of its block, and the full block's size and digests."""

    header: bytes
    block: bytes
    block_bytes: int
    block_sha1: str | None = None
    payload_sha1: str | None = None


def read_frames(
    name: str, stream: BinaryIO, keep: BlockFilter = whole_blocks, digests: bool = False
) -> Iterator[Frame]:
    """Yield one frame per record, buffering at most one chunk beyond what ``keep`` selects.

    The file extension of ``name`` selects gzip, bzip2 or no compression. ``DamagedArchive`` is
    raised at the first corruption, after all preceding records have been yielded.
    """
    decoder_factory = _DECODERS.get(name[name.rfind(".") :])
    raw_chunks = iter(partial(stream.read, CHUNK_BYTES), b"")
    reader = _ArchiveReader(
        _decompress(stream, decoder_factory) if decoder_factory else raw_chunks
    )
    while header := reader.next_header():
        length = _block_length(header)
        chunks = reader.next_block(length)
        if digests:
            hashes = Digests(header)
            chunks = map(hashes.update, chunks)
        selected_chunks = []
        remaining_bytes = ROW_BYTES - len(header)
        for chunk in keep(header, chunks):
            if (remaining_bytes := remaining_bytes - len(chunk)) < 0:
                selected_chunks.clear()
                break
            selected_chunks.append(chunk)
        # Draining the block is the only way to tell an oversized record from a corrupt length.
        for _ in chunks:
            pass
        if remaining_bytes < 0:
            raise RecordTooLarge(
                f"{name} has a record of {length:.0f} bytes, too many for one row"
            )
        yield Frame(
            header,
            b"".join(selected_chunks),
            int(length),
            *(hashes.hex() if digests else ()),
        )


class _ArchiveReader:
    """Reads alternating headers and blocks from an archive's uncompressed bytes."""

    def __init__(self, chunks: Iterator[bytes]):
        self._chunks, self._buffer = chunks, bytearray()

    def next_header(self) -> bytes | None:
        if not (self._fill(len(_MAGIC)) or self._buffer):
            return None
        if not self._buffer.startswith(_MAGIC):
            raise DamagedArchive("no record starts here")
        search_start = 0
        while (terminator_index := self._buffer.find(EMPTY_LINE, search_start)) < 0:
            search_start = len(self._buffer) - len(EMPTY_LINE)
            if search_start > ROW_BYTES:
                raise RecordTooLarge("A record header is too long for one row")
            if not self._fill(len(self._buffer) + 1):
                raise DamagedArchive("record header is cut short")
        return self._take(terminator_index + len(EMPTY_LINE))

    def next_block(self, length: float) -> Iterator[bytes]:
        while length and self._fill(1):
            chunk = self._take(int(min(length, PIECE_BYTES)))
            length -= len(chunk)
            yield chunk
        if not self._fill(len(EMPTY_LINE)):
            raise DamagedArchive("record block is cut short")
        if self._take(len(EMPTY_LINE)) != EMPTY_LINE:
            raise DamagedArchive("record does not end where its length says")

    def _fill(self, size: int) -> bool:
        while len(self._buffer) < size:
            if (chunk := next(self._chunks, None)) is None:
                return False
            self._buffer += chunk
        return True

    def _take(self, max_bytes: int) -> bytes:
        data = bytes(memoryview(self._buffer)[:max_bytes])
        del self._buffer[:max_bytes]
        return data


def _block_length(header: bytes) -> float:
    if not _HEADER.fullmatch(header):
        raise DamagedArchive("record header is malformed")
    if not (digits := _CONTENT_LENGTH(header)).isdigit():
        raise DamagedArchive("record length is missing or not a number")
    # Unlike int, float parses any number of digits, and it is exact up to petabytes.
    return float(digits)


def _decompress(stream: BinaryIO, decoder_factory: Callable) -> Iterator[bytes]:
    """Decompress a file of one or more concatenated members."""
    decoder = decoder_factory()
    member_start = 0
    position = 0
    emitted_bytes = 0
    pending = b""
    while pending := pending or stream.read(CHUNK_BYTES):
        try:
            for chunk in _decompress_chunk(decoder, pending):
                emitted_bytes += len(chunk)
                yield chunk
        except DamagedArchive:
            yield from _recover_partial_output(
                stream, decoder_factory(), member_start, position, emitted_bytes
            )
            raise
        position += len(pending) - len(decoder.unused_data)
        pending = decoder.unused_data
        if decoder.eof:
            decoder = decoder_factory()
            member_start = position
            emitted_bytes = 0
    if position > member_start:
        raise DamagedArchive("compressed data is cut short")


def _decompress_chunk(decoder, compressed: bytes) -> Iterator[bytes]:
    """Decompress into bounded chunks, since a few compressed bytes can expand to gigabytes."""
    while True:
        try:
            chunk = decoder.decompress(compressed, PIECE_BYTES)
        except (zlib.error, OSError) as error:
            raise DamagedArchive("compressed data is invalid") from error
        yield chunk
        if decoder.eof or len(chunk) < PIECE_BYTES:
            return
        compressed = getattr(decoder, "unconsumed_tail", b"")


def _recover_partial_output(
    stream: BinaryIO, decoder, member_start: int, chunk_start: int, skip_bytes: int
) -> Iterator[bytes]:
    """Recover the output that a decoder drops when it fails partway through a chunk."""
    stream.seek(member_start)
    offsets = range(member_start, chunk_start, CHUNK_BYTES)
    sizes = chain(
        (min(CHUNK_BYTES, chunk_start - offset) for offset in offsets),
        [1] * CHUNK_BYTES,
    )
    with suppress(DamagedArchive):
        for size in sizes:
            for chunk in _decompress_chunk(decoder, stream.read(size)):
                yield chunk[skip_bytes:]
                skip_bytes = max(0, skip_bytes - len(chunk))
