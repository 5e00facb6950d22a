"""Block filters that control how much of each record's block the archive reader returns.

Catalyst can't push filters or column pruning into a Python reader, so a job declares what it needs
by passing one of these functions as ``keep``. Each takes a record's header and the chunks of its
block, and yields a prefix of the block. The rest is discarded unbuffered, so it can be any size.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

from gleaner.functions import headers

BlockFilter = Callable[[bytes, Iterator[bytes]], Iterable[bytes]]

EMPTY_LINE = headers.HEADER_TERMINATOR.encode()


def header_field_getter(name: str) -> Callable[[bytes], bytes]:
    """Build a getter that returns the first ``name`` field's trimmed value, or empty if absent."""
    search = re.compile(rf"\r\n(?i:{name}):([^\r\n]*)".encode()).search
    return lambda header: match[1].strip(b" \t") if (match := search(header)) else b""


_CONTENT_TYPE = header_field_getter("content-type")
_WARC_TYPE = header_field_getter("warc-type")


def whole_blocks(header: bytes, pieces: Iterator[bytes]) -> Iterable[bytes]:
    """Keep the entire block."""
    return pieces


def no_blocks(header: bytes, pieces: Iterator[bytes]) -> Iterable[bytes]:
    """Discard the entire block."""
    return ()


def plain_texts(header: bytes, pieces: Iterator[bytes]) -> Iterable[bytes]:
    """Keep only the blocks of ``conversion`` records."""
    return pieces if _WARC_TYPE(header) == b"conversion" else ()


def http_headers(header: bytes, pieces: Iterator[bytes]) -> Iterable[bytes]:
    """Keep only HTTP headers, without payloads."""
    return _DelimiterScanner(EMPTY_LINE).through(pieces) if _is_http(header) else ()


def page_heads(header: bytes, pieces: Iterator[bytes]) -> Iterable[bytes]:
    """Keep the HTTP header and the page through ``<body``, for HTML responses only."""
    scanner = _DelimiterScanner(EMPTY_LINE)
    http_header = b"".join(scanner.through(pieces)) if _is_http(header) else b""
    if b"text/html" in _CONTENT_TYPE(http_header):
        yield http_header
        yield from _DelimiterScanner(b"<body").through(chain([scanner.rest], pieces))


class Digests:
    """Incrementally computes the SHA-1 digests of a block and its payload."""

    def __init__(self, header: bytes):
        self._block, self._payload = hashlib.sha1(), None
        self._http_header = _DelimiterScanner(EMPTY_LINE) if _is_http(header) else None

    def update(self, chunk: bytes) -> bytes:
        self._block.update(chunk)
        if self._payload:
            self._payload.update(chunk)
        elif self._http_header and (end := self._http_header.end_in(chunk)):
            self._payload = hashlib.sha1(chunk[end:])
        return chunk

    def hex(self) -> tuple[str, str]:
        return self._block.hexdigest(), (self._payload or self._block).hexdigest()


class _DelimiterScanner:
    """Finds the first ``delimiter`` in a stream of chunks, even across chunk boundaries."""

    def __init__(self, delimiter: bytes):
        self._mark = delimiter
        self._tail = b""
        self.rest = b""

    def end_in(self, chunk: bytes) -> int | None:
        buffer = self._tail + chunk
        self._tail = buffer[1 - len(self._mark) :]
        start = buffer.find(self._mark)
        return None if start < 0 else start + len(self._mark) + len(chunk) - len(buffer)

    def through(self, pieces: Iterator[bytes]) -> Iterator[bytes]:
        """Yield bytes through the delimiter and store the remainder of that chunk in ``rest``."""
        for chunk in pieces:
            end = self.end_in(chunk)
            yield chunk[:end]
            if end:
                self.rest = chunk[end:]
                return


def _is_http(header: bytes) -> bool:
    return _CONTENT_TYPE(header).startswith(b"application/http")
