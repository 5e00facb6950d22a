"""Extract hosts and top-level domains, and validate URI syntax."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleaner.functions.text import ascii_lower


def url_host(url: Column) -> Column:
    """Return the third ``/``-separated segment, keeping case, port and user info; empty if none."""
    # Pad so a third segment always exists. This is twice as fast as splitting the whole URL.
    padded = F.concat_ws("", url, F.lit("//"))
    return F.substring_index(F.substring_index(padded, "/", 3), "/", -1)


def host_tld(host: Column) -> Column:
    """Return the top-level domain (the last dot-separated label), ignoring trailing dots."""
    return F.substring_index(F.rtrim(host, F.lit(".")), ".", -1)


def canonical_host(host: Column) -> Column:
    """Normalize a host: lowercase it and strip user info, port, trailing dots and ``www.``."""
    authority = F.regexp_extract(host, r"^[^?#]*", 0)
    hostname = F.substring_index(F.substring_index(authority, "@", -1), ":", 1)
    return F.regexp_replace(F.rtrim(ascii_lower(hostname), F.lit(".")), r"^www\.", "")


def is_uri(text: Column) -> Column:
    """Check whether the text is a valid RFC 3986 URI, including a scheme."""
    return text.rlike(_build_uri_pattern()) & ~text.rlike(r"%(?!\p{XDigit}{2})")


def _build_uri_pattern() -> str:
    """Build a regex for RFC 3986 Appendix A, treating ``%`` as an ordinary character.

    Percent-encoding is validated separately. That leaves only repeated character classes, which
    Java matches without recursion regardless of URI length.
    """
    allowed_chars = r"A-Za-z0-9._~!$&'()*+,;=\-"
    ip_literal = (
        rf"\[(?:{_build_ipv6_pattern()}|[vV]\p{{XDigit}}+\.[{allowed_chars}:]+)\]"
    )
    authority = rf"(?:[{allowed_chars}%:]*+@)?(?:{ip_literal}|[{allowed_chars}%]*+)(?::[0-9]*+)?"
    path = rf"[{allowed_chars}%:@/]*+"
    query_or_fragment = rf"[{allowed_chars}%:@/?]*+"
    hier_part = rf"(?://{authority}(?:/{path})?|(?!//){path})"
    return rf"\A[A-Za-z][A-Za-z0-9+.\-]*+:{hier_part}(?:\?{query_or_fragment})?(?:#{query_or_fragment})?\z"


def _build_ipv6_pattern() -> str:
    hextet = r"\p{XDigit}{1,4}"
    octet = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
    low_32_bits = rf"(?:{hextet}:{hextet}|{octet}(?:\.{octet}){{3}})"
    suffixes = [f"(?:{hextet}:){{{n}}}{low_32_bits}" for n in range(5, -1, -1)] + [
        hextet,
        "",
    ]
    prefixes = [""] + [f"(?:(?:{hextet}:){{0,{n}}}{hextet})?" for n in range(7)]
    compressed_forms = [
        f"{prefix}::{suffix}" for prefix, suffix in zip(prefixes, suffixes)
    ]
    return "|".join([f"(?:{hextet}:){{6}}{low_32_bits}", *compressed_forms])
