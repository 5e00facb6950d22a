"""Build the country lookup table from saved wiki pages that list country TLDs."""

from collections.abc import Mapping
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# The CSS class of a wiki page's content div, and the short country names used in the lookup.
CONTENT_CLASS = "mw-parser-output"
COUNTRY_ALIASES = {"People's Republic of China": "China"}

_ENTRIES_TYPE = pa.list_(pa.struct({"code": pa.string(), "country": pa.string()}))


def parse_list_entries(
    pages: DataFrame, aliases: Mapping[str, str] = COUNTRY_ALIASES
) -> DataFrame:
    """Explode each page's ``html`` into rows of ``entry_no`` (zero-based), ``tld`` and ``country``.

    An entry is a classless ``li`` with two or more links, inside a classless ``ul``, inside the
    page's last content div. The TLD is the first link's text with dots removed, and the country
    is the second link's text.
    """

    @F.arrow_udf(from_arrow_type(_ENTRIES_TYPE))
    def parse_entries(html: pa.Array) -> pa.Array:
        return pa.array(
            [_CountryListParser().read(page.as_py() or "") for page in html],
            _ENTRIES_TYPE,
        )

    return (
        pages.select(
            "*", F.posexplode(parse_entries("html")).alias("entry_no", "entry")
        )
        .withColumns(
            {
                "tld": F.translate("entry.code", ".", ""),
                "country": F.col("entry.country"),
            }
        )
        .replace(dict(aliases), subset="country")
        .drop("html", "entry")
    )


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest country for each ``tld`` and the number of pages listing that TLD."""
    sort_key = F.struct("fetched_at", "page_id", "entry_no", "country")
    return entries.groupBy("tld").agg(
        F.max(sort_key)["country"].alias("country"),
        F.count_distinct("page_id").alias("n_pages"),
    )


def upsert_lookup(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the lookup and add each row's ``status``. No rows are deleted."""
    old_country = F.col("old_country")
    new_country = F.col("country")
    status = (
        F.when(old_country.isNull(), "inserted")
        .when(new_country.isNull(), "kept")
        .when(old_country == new_country, "confirmed")
        .otherwise("updated")
    )
    return (
        existing.select("tld", new_country.alias("old_country"))
        .join(updates, "tld", "full")
        .select(
            "tld",
            F.coalesce(new_country, old_country).alias("country"),
            old_country,
            status.alias("status"),
        )
    )


def require_unique_tlds(lookup: DataFrame) -> None:
    """Raise ``ValueError`` on a duplicate ``tld``, which would double-count its sites in joins."""
    if duplicate := lookup.groupBy("tld").count().where("count > 1").first():
        raise ValueError(
            f"The lookup lists the tld {duplicate.tld!r} {duplicate['count']} times"
        )


@dataclass
class _Element:
    """An open HTML element. ``parts`` accumulates a link's text or a list item's links."""

    tag: str
    entries: list | None = None
    in_list: bool = False
    parts: list | None = None


class _CountryListParser(HTMLParser):
    """Extract country entries by tracking div, ul, li and a nesting, which a regex cannot do."""

    def __init__(self):
        super().__init__()
        self._open = [_Element("")]
        self._entries = []

    def read(self, html: str) -> list[tuple[str, str]]:
        self.feed(html)
        self.close()
        items = (links for links in self._entries if len(links) >= 2)
        return [("".join(code), "".join(country)) for code, country, *_ in items]

    def handle_starttag(self, tag, attrs):
        if tag not in ("div", "ul", "li", "a"):
            return
        classes = (dict(attrs).get("class") or "").split()
        element = _Element(tag, self._open[-1].entries, self._open[-1].in_list)
        if tag == "div" and CONTENT_CLASS in classes:
            element.entries = self._entries = []
            element.in_list = False
        elif tag == "ul" and not classes:
            element.in_list = element.entries is not None
        elif tag == "li" and not classes and element.in_list:
            element.parts = []
            element.entries.append(element.parts)
        elif tag == "a":
            element.parts = []
            self._add_to_open("li", element.parts)
        self._open.append(element)

    def handle_endtag(self, tag):
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                del self._open[depth:]
                return

    def handle_data(self, data):
        self._add_to_open("a", data)

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...>`` as a comment, as browsers do. The base class raises on unknown ones."""
        return self.parse_bogus_comment(i, report)

    def _add_to_open(self, tag: str, part) -> None:
        for element in self._open:
            if element.tag == tag and element.parts is not None:
                element.parts.append(part)
