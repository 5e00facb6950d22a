"""WARC test data builders and a simple, unoptimized reference parser."""

import base64
import bz2
import hashlib
import re
import zlib
from collections import Counter, defaultdict
from dataclasses import dataclass

from tests.support import read_stored_rows

BOOTSTRAP_LINK = '<link rel="stylesheet" href="/bootstrap.min.css"/>'


def record(block: bytes, *fields: str, version: str = "1.0") -> bytes:
    """Build a WARC record with the given header lines and a correct Content-Length."""
    lines = [f"WARC/{version}", *fields, f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def response(
    url: str, body: str | bytes, *fields: str, content_type: str = "text/html"
) -> bytes:
    """Build a WARC record containing an HTTP response."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\n\r\n".encode()
    return record(
        http_header + (body.encode() if isinstance(body, str) else body),
        "WARC-Type: response",
        f"WARC-Target-URI: {url}",
        "Content-Type: application/http; msgtype=response",
        *fields,
    )


def sites(tld: str, n_bootstrap: int, n_sites: int) -> bytes:
    """Build one response for each of ``n_sites`` hosts; the first ``n_bootstrap`` use Bootstrap."""
    return b"".join(
        response(
            f"http://site{i}.example.{tld}/",
            BOOTSTRAP_LINK if i < n_bootstrap else "<p>",
        )
        for i in range(n_sites)
    )


def sha1_label(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in WARC header format (``sha1:<base32>``)."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


@dataclass
class Record:
    """A parsed WARC record."""

    offset: int
    header: bytes
    block: bytes

    def __post_init__(self):
        self.end = self.offset + len(self.header) + len(self.block) + 4
        self.fields = _fields(self.header)
        self.url, self.kind = self.fields.get("warc-target-uri"), self.fields.get(
            "warc-type"
        )
        head, separator, body = self.block.partition(b"\r\n\r\n")
        is_http = separator and self.fields.get("content-type", "").startswith(
            "application/http"
        )
        self.http_header, self.payload = (
            (head + separator, body) if is_http else (b"", self.block)
        )
        self.http_fields = _fields(self.http_header)
        self.content_type = self.http_fields.get("content-type")
        mime_type = (
            self.content_type.split(";")[0].lower() if self.content_type else None
        )
        self.summary = (self.url, len(self.payload) if is_http else None, mime_type)
        self.host = ((self.url or "").split("/") + ["", ""])[2]
        self.tld = self.host.rstrip(".").split(".")[-1]


def parse_records(data: bytes) -> list[Record]:
    """Parse records from ``data``, stopping at the first malformed or truncated one."""
    records, offset = [], 0
    while (header_end := data.find(b"\r\n\r\n", offset)) >= 0:
        version, *lines = data[offset:header_end].split(b"\r\n")
        content_length = _fields(data[offset:header_end]).get("content-length", "")
        if version not in (b"WARC/1.0", b"WARC/1.1") or not all(
            b":" in line for line in lines
        ):
            break
        if not re.fullmatch("[0-9]+", content_length):
            break
        block_end = header_end + 4 + int(content_length)
        if data[block_end : block_end + 4] != b"\r\n\r\n":
            break
        records.append(
            Record(
                offset, data[offset : header_end + 4], data[header_end + 4 : block_end]
            )
        )
        offset = records[-1].end
    return records


def parse_file(file_name: str, content: bytes) -> tuple[list[Record], bool]:
    """Return a file's readable records and whether the file is corrupt."""
    data, decompression_failed = content, False
    if file_name.endswith((".gz", ".bz2")):
        data = b""
        while content and not decompression_failed:
            decompressor = (
                zlib.decompressobj(31)
                if file_name.endswith(".gz")
                else bz2.BZ2Decompressor()
            )
            try:
                data += decompressor.decompress(content)
                content, decompression_failed = (
                    decompressor.unused_data,
                    not decompressor.eof,
                )
            except (zlib.error, OSError):
                decompression_failed = True
    records = parse_records(data)
    return records, decompression_failed or len(data) > (
        records[-1].end if records else 0
    )


def read_stored_records(data_dir) -> list[tuple[str, Record]]:
    """Return a (file path, record) pair for each readable record in the ``warc_files`` table."""
    return [
        (row["file_path"], parsed_record)
        for row in read_stored_rows(data_dir, "warc_files")
        for parsed_record in parse_file(row["file_path"], row["content"])[0]
    ]


def expected_ratios(data_dir) -> list[tuple]:
    """Compute the Bootstrap usage ratio per country TLD with at least 100 sites in ``warc_files``."""
    countries = {
        row["tld"]: row["country"] for row in read_stored_rows(data_dir, "country_tlds")
    }
    bootstrap_pattern = (
        r"""<link rel=("stylesheet"|'stylesheet').*bootstrap(\.min)?\.css.*/>"""
    )
    usage_by_site = defaultdict(bool)
    for _, page in read_stored_records(data_dir):
        if "text/html" in (page.content_type or "") and page.tld in countries:
            head = page.payload.decode(errors="replace").split("<body")[0]
            lines = re.split("[\n\r\x85\u2028\u2029]", head)
            usage_by_site[page.tld, page.host] |= any(
                re.search(bootstrap_pattern, line) for line in lines
            )
    site_counts = Counter(tld for tld, _ in usage_by_site)
    bootstrap_counts = Counter(
        tld for (tld, _), uses_bootstrap in usage_by_site.items() if uses_bootstrap
    )
    return [
        (tld, countries[tld], n, bootstrap_counts[tld], bootstrap_counts[tld] / n)
        for tld, n in site_counts.items()
        if n >= 100
    ]


def _fields(header: bytes) -> dict[str, str]:
    pairs = [
        line.split(":", 1) for line in header.decode(errors="replace").split("\r\n")[1:]
    ]
    return {
        pair[0].lower(): pair[1].strip(" \t")
        for pair in reversed(pairs)
        if len(pair) == 2
    }
