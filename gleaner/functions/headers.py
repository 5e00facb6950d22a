"""Parse fields, media types and digests in WARC and HTTP headers."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleaner.functions.text import ascii_lower, lower

HEADER_TERMINATOR = "\r\n\r\n"
# Matches an ISO 28500 record header. The regex behaves the same in Java and Python.
WARC_HEADER_PATTERN = r"WARC/1\.[01]\r\n(?:[^:\r\n]++:[^\r\n]*+\r\n)*+\r\n"

_SHA1_LABEL = "sha1:"
_RADIX_32_DIGITS = string.digits + string.ascii_uppercase[:22]
_BASE_32_ALPHABET = string.ascii_lowercase + "234567"


def header_value(header: Column, name: str) -> Column:
    """Return the trimmed value of the first field called ``name``, ignoring case.

    A missing field returns null, and an empty field returns an empty string.
    """
    pattern = rf"(?i)\r\n{re.escape(name)}:([^\r\n]*)"
    return F.trim(
        F.get(F.regexp_extract_all(header, F.lit(pattern), 1), 0), F.lit(" \t")
    )


def is_html(content_type: Column) -> Column:
    """Check whether a content type contains ``text/html`` (case-sensitive)."""
    return content_type.contains("text/html")


def media_type(content_type: Column) -> Column:
    """Return the lowercased content type before the first ``;``, or null if missing or empty."""
    return F.when(content_type != "", lower(F.substring_index(content_type, ";", 1)))


def digest_matches(declared: Column, sha1_hex: Column) -> Column:
    """Compare a declared Base32 digest with a hex digest. Null without a ``sha1:`` prefix."""
    computed = F.concat(F.lit(_SHA1_LABEL), _hex_to_base32(sha1_hex))
    return F.when(declared.startswith(_SHA1_LABEL), ascii_lower(declared)) == computed


def _hex_to_base32(digest: Column) -> Column:
    """Convert a 40-digit hex digest to lowercase RFC 4648 Base32, 40 bits at a time."""
    chunks = [
        F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    ]
    return F.translate(F.concat(*chunks), _RADIX_32_DIGITS, _BASE_32_ALPHABET)
