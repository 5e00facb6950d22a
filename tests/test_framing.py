"""Tests for splitting WARC archives into records. The corrupt inputs are synthetic."""

import bz2
import gzip
import hashlib
import io
import random
import tracemalloc
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gleaner.sources import framing
from gleaner.sources.blocks import http_headers, no_blocks, page_heads, whole_blocks
from gleaner.sources.framing import (
    CHUNK_BYTES,
    DamagedArchive,
    RecordTooLarge,
    read_frames,
)
from tests.odd_rows import MALFORMED_RECORDS, EDGE_CASE_RECORDS
from tests.warc import parse_file, parse_records, record, response

ARCHIVE_ENCODERS = {
    "a.warc": b"".join,
    "whole.gz": lambda records: gzip.compress(b"".join(records)),
    "members.gz": lambda records: b"".join(map(gzip.compress, records)),
    "members.bz2": lambda records: b"".join(map(bz2.compress, records)),
}


def read(name, content, block_selector=whole_blocks):
    blocks = []
    try:
        for frame in read_frames(name, io.BytesIO(content), block_selector):
            blocks.append(frame.block)
    except DamagedArchive as error:
        return blocks, str(error)
    return blocks, None


@given(
    name=st.sampled_from(list(ARCHIVE_ENCODERS)),
    blocks=st.lists(
        st.binary() | st.sampled_from([b"\r\n\r\n", record(b"inner")]), max_size=6
    ),
)
def test_records_round_trip(name, blocks):
    assert read(name, ARCHIVE_ENCODERS[name]([record(block) for block in blocks])) == (
        blocks,
        None,
    )


@pytest.mark.parametrize("name", ARCHIVE_ENCODERS)
def test_reads_records_spanning_chunk_boundaries(name):
    random_bytes = random.Random(0).randbytes(3 * CHUNK_BYTES)
    for size in [*range(CHUNK_BYTES - 90, CHUNK_BYTES), len(random_bytes)]:
        blocks = [random_bytes[:size], b"next"]
        assert read(
            name, ARCHIVE_ENCODERS[name]([record(block) for block in blocks])
        ) == (blocks, None)


@pytest.mark.parametrize("name", ARCHIVE_ENCODERS)
def test_recovers_records_before_truncation_at_any_offset(name):
    content = ARCHIVE_ENCODERS[name](
        [record(b"first"), record(b"second"), record(b"third")]
    )
    for offset in range(len(content) + 1):
        expected, is_corrupt = parse_file(name, content[:offset])
        blocks, error = read(name, content[:offset])
        assert (blocks, error is not None) == ([r.block for r in expected], is_corrupt)


@pytest.mark.parametrize("broken", MALFORMED_RECORDS)
def test_reading_stops_at_first_malformed_record(broken):
    blocks, error = read("a.warc", record(b"good") + broken + record(b"lost"))
    assert blocks == [b"good"] and error


@pytest.mark.parametrize("piece_bytes", [700, framing.PIECE_BYTES])
@pytest.mark.parametrize("n_records", [3, 200])
def test_recovers_records_before_corrupt_compressed_data(
    monkeypatch, n_records, piece_bytes
):
    monkeypatch.setattr(framing, "PIECE_BYTES", piece_bytes)
    blocks = [random.Random(i).randbytes(500) for i in range(n_records)]
    compressor = zlib.compressobj(wbits=31)
    partial_member = compressor.compress(b"".join(map(record, blocks[1:])))
    partial_member += compressor.flush(zlib.Z_FULL_FLUSH)
    content = gzip.compress(record(blocks[0])) + partial_member + b"\xff" * 9
    assert read("a.gz", content) == (blocks, "compressed data is invalid")


def test_io_error_is_not_reported_as_archive_corruption():
    class FailingFile(io.BytesIO):
        def read(self, size):
            raise OSError("device not ready")

    with pytest.raises(OSError, match="device not ready"):
        list(read_frames("a.bz2", FailingFile()))


@pytest.mark.parametrize("name", ARCHIVE_ENCODERS)
def test_reads_multi_chunk_record_and_subsequent_records(monkeypatch, name):
    monkeypatch.setattr(framing, "PIECE_BYTES", 64)
    blocks = [b"before", random.Random(0).randbytes(50_000), b"after"]
    assert read(name, ARCHIVE_ENCODERS[name]([record(block) for block in blocks])) == (
        blocks,
        None,
    )


@pytest.mark.parametrize("name", ["members.gz", "members.bz2"])
def test_streams_highly_compressed_block_with_bounded_memory(name):
    size = 24 * framing.PIECE_BYTES
    content = ARCHIVE_ENCODERS[name]([record(bytes(size)), record(b"after")])
    tracemalloc.start()
    frames = list(read_frames(name, io.BytesIO(content), no_blocks, digests=True))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [frame.block_bytes for frame in frames] == [
        size,
        5,
    ] and peak_bytes < size / 2
    assert frames[0].block_sha1 == hashlib.sha1(bytes(size)).hexdigest()


def test_oversized_record_raises_only_when_reading_whole_blocks(monkeypatch):
    monkeypatch.setattr(framing, "ROW_BYTES", 500)
    content = response("http://a.xa/", "<head><body" + "x" * 900) + record(b"after")
    with pytest.raises(RecordTooLarge, match="a.warc"):
        read("a.warc", content)
    for block_selector in (no_blocks, http_headers, page_heads):
        blocks, error = read("a.warc", content, block_selector)
        assert (len(blocks), error) == (2, None)
    assert read("a.warc", content[:800]) == ([], "record block is cut short")


@pytest.mark.parametrize("piece_bytes", [1, 3, 1000])
def test_selected_content_and_digests_are_independent_of_chunk_size(
    monkeypatch, piece_bytes
):
    monkeypatch.setattr(framing, "PIECE_BYTES", piece_bytes)
    page = "<bod<head><body>text<body"
    pages = (
        response("a:", page, content_type=mime) for mime in ("text/html", "text/plain")
    )
    content = b"".join([*EDGE_CASE_RECORDS, *pages])
    records = parse_records(content)

    expected_heads = [
        (
            r.http_header + b"".join(r.payload.partition(b"<body")[:2])
            if "text/html" in (r.content_type or "")
            else b""
        )
        for r in records
    ]
    assert read("a.warc", content, page_heads) == (expected_heads, None)
    frames = read_frames("a.warc", io.BytesIO(content), http_headers, digests=True)
    for frame, r in zip(frames, records, strict=True):
        assert frame.block == r.http_header or not r.http_header
        assert frame[3:] == (
            hashlib.sha1(r.block).hexdigest(),
            hashlib.sha1(r.payload).hexdigest(),
        )
