"""Extract and match stylesheet links in HTML pages.

Pages are untrusted, so every regex here runs in linear time: if an opening delimiter is never
closed, a second alternative consumes the remaining input so that it is not rescanned.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleaner.functions.text import contains_any, decode_utf8

# Stylesheet link delimiters and Bootstrap's distribution file names.
LINK_OPENING = """<link rel=(?:"stylesheet"|'stylesheet')"""
LINK_CLOSING = "/>"
BOOTSTRAP_FILES = ("bootstrap.css", "bootstrap.min.css")

_LINK_TAG_PATTERN = r"(?i)<link[^>]*+>?"
_STYLESHEET_NAME_PATTERN = r"(?<![\w.-])[\w.-]++(?<=\.css)"
_BOOTSTRAP_VERSION_PATTERN = (
    r"bootstrap(?:[/@-]|(?:\.min)?\.css\?ver=)([0-9]++(?:\.[0-9]++)++)"
)


@dataclass(frozen=True)
class StylesheetRule:
    """Rule for detecting whether a page payload loads a given stylesheet.

    A link spans from a match of the ``opening`` regex through the last ``closing`` literal on that
    line, and must contain one of the substrings in ``needles``. As a result, tags on the same line
    merge into one match, and by default tags closed by a bare ``>`` are missed.
    """

    needles: Sequence[str] = BOOTSTRAP_FILES
    opening: str = LINK_OPENING
    closing: str = LINK_CLOSING

    def links(self, payload: Column) -> Column:
        """Extract all stylesheet links from the page head in order, regardless of ``needles``."""
        pattern = f"{self.opening}(?:.*{re.escape(self.closing)}|.*)"
        matches = F.regexp_extract_all(page_head(payload), F.lit(pattern), 0)
        return F.filter(matches, lambda link: link.endswith(self.closing))

    def matches_link(self, link: Column) -> Column:
        """Check whether a link loads the stylesheet."""
        return contains_any(link, self.needles)

    def matches_page(self, payload: Column) -> Column:
        """Check whether any link loads the stylesheet. A substring prefilter skips most pages."""
        is_candidate = _extract_raw_head(payload).contains(
            commonprefix(list(self.needles))
        )
        has_link = self.matches_link(F.array_join(self.links(payload), "\n"))
        return F.when(is_candidate, has_link).otherwise(False)

    def matches_tolerantly(self, payload: Column) -> Column:
        """Like ``matches_page``, but with lenient, browser-like parsing.

        Ignores case, attribute order, quoting and line breaks, and skips HTML comments.
        """
        html = payload.cast("string")
        without_comments = F.regexp_replace(html, r"(?s)<!--.*?-->|(<!--.*)", "$1")
        head = _extract_raw_head(payload)
        markup = F.when(head.contains("<!--"), without_comments).otherwise(head)
        has_link = F.exists(
            F.regexp_extract_all(
                F.regexp_replace(markup, "(?is)<body.*", ""),
                F.lit(_LINK_TAG_PATTERN),
                0,
            ),
            lambda tag: tag.endswith(">")
            & tag.rlike("(?i)stylesheet")
            & contains_any(tag, self.needles, ignore_case=True),
        )
        is_candidate = contains_any(
            markup, [commonprefix(list(self.needles))], ignore_case=True
        )
        return F.when(is_candidate, has_link).otherwise(False)


BOOTSTRAP_RULE = StylesheetRule()


def decode_payload(payload: Column) -> Column:
    """Decode a payload as UTF-8, ignoring its declared charset. Null becomes an empty string."""
    return F.coalesce(decode_utf8(payload), F.lit(""))


def page_head(payload: Column) -> Column:
    """Return the text before the first ``<body``, or all if absent, without decoding the body."""
    return decode_payload(_extract_raw_head(payload))


def extract_stylesheet_names(links: Column) -> Column:
    """Extract ``.css`` file names from an array of links, without directory or query string."""
    return F.regexp_extract_all(
        F.array_join(links, "\n"), F.lit(_STYLESHEET_NAME_PATTERN), 0
    )


def bootstrap_version(link: Column) -> Column:
    """Extract the first dotted Bootstrap version number from a link, defaulting to ``unknown``."""
    return F.coalesce(
        F.get(F.regexp_extract_all(link, F.lit(_BOOTSTRAP_VERSION_PATTERN), 1), 0),
        F.lit("unknown"),
    )


def _extract_raw_head(payload: Column) -> Column:
    return F.substring_index(payload.cast("string"), "<body", 1)
