"""Tokenization, normalization and keyword matching for plain text."""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN_PATTERN = r"[^ \t\n\r\f]+"
_LETTER_MARK_OR_NUMBER = r"[\p{L}\p{M}\p{N}]"


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def lower(text: Column) -> Column:
    """Lowercase short text. An ASCII fast path saves the JVM seconds of loading Unicode tables."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, ascii_lower(text)).otherwise(F.lower(text))


def contains_any(
    text: Column, substrings: Sequence[str], ignore_case: bool = False
) -> Column:
    """Check for any of the literal ``substrings``. ``ignore_case`` only affects ASCII letters."""
    if not substrings:
        raise ValueError("Give at least one text to search for")
    flags = "(?i)" if ignore_case else ""
    return text.rlike(flags + "|".join(map(re.escape, substrings)))


def tokens(text: Column) -> Column:
    """Tokenize text on spaces, tabs, line breaks and form feeds."""
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)


def normalize_word(word: Column) -> Column:
    """Strip surrounding punctuation and lowercase ASCII letters. The result may be empty."""
    pattern = f"(?s){_LETTER_MARK_OR_NUMBER}(?:.*{_LETTER_MARK_OR_NUMBER})?"
    return ascii_lower(F.regexp_extract(word, pattern, 0))


def find_keywords(word: Column, keywords: Sequence[str]) -> Column:
    """Return all ``keywords`` that are substrings of ``word``, ignoring ASCII case."""
    return F.array_compact(F.array(*_build_keyword_matches(word, keywords)))


def find_first_keyword(word: Column, keywords: Sequence[str]) -> Column:
    """Return the first keyword, in list order, that occurs in ``word``, or null."""
    return F.coalesce(*_build_keyword_matches(word, keywords))


def _build_keyword_matches(word: Column, keywords: Sequence[str]) -> list[Column]:
    return [
        F.when(contains_any(word, [keyword], ignore_case=True), keyword)
        for keyword in dict.fromkeys(keywords)
    ]
