"""Tests for the ratio report, the country lookup and the tables persisted across crawls."""

import gzip
import html
import re

import pytest
from pyspark.sql import functions as F

from gleaner.plans.crawl import jobs, queries, sql, stages
from gleaner.plans.crawl.inputs import load_crawl_tables
from gleaner.sources.countries import built_in_countries
from gleaner.sources.tables import read_table
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_same_rows,
    at,
    data_dir,
    read_output_lines,
    collect_sorted_rows,
    read_stored_rows,
)
from tests.warc import sites

# (TLD, country, Bootstrap site count, total site count), sorted by ascending ratio.
RANKING = [
    ("cn", "China", 1, 112),
    ("jp", "Japan", 10, 821),
    ("hu", "Hungary", 2, 114),
    ("be", "Belgium", 2, 108),
    ("se", "Sweden", 3, 151),
    ("cz", "Czech Republic", 3, 144),
    ("de", "Germany", 19, 868),
    ("ua", "Ukraine", 5, 228),
    ("es", "Spain", 3, 129),
    ("ru", "Russia", 42, 1651),
    ("ir", "Iran", 3, 104),
    ("nl", "Netherlands", 7, 234),
    ("ch", "Switzerland", 4, 123),
    ("uk", "United Kingdom", 24, 715),
    ("fr", "France", 5, 138),
    ("at", "Austria", 4, 102),
    ("ca", "Canada", 5, 121),
    ("au", "Australia", 12, 281),
    ("it", "Italy", 20, 369),
    ("pl", "Poland", 10, 167),
    ("eu", "European Union", 8, 124),
    ("ro", "Romania", 7, 105),
    ("br", "Brazil", 23, 289),
    ("in", "India", 10, 118),
]


def test_report_ranks_countries_and_overwrites_on_rerun(spark, tmp_path):
    for tld, _, n_bootstrap, n_sites in RANKING:
        (tmp_path / f"{tld}.warc.gz").write_bytes(
            gzip.compress(sites(tld, n_bootstrap, n_sites))
        )
    excluded = (
        sites("com", 9, 200) + sites("dk", 9, 99) + sites("cn", 0, 5) + b"cut off"
    )
    (tmp_path / "more.warc.gz").write_bytes(gzip.compress(excluded))
    output = tmp_path / "report"

    ranking_df = jobs.write_ratio_report(spark, f"{tmp_path}/*.warc.gz", str(output))
    assert collect_sorted_rows(ranking_df) == [
        (rank, tld, country, n, hits, hits / n)
        for rank, (tld, country, hits, n) in enumerate(RANKING, start=1)
    ]
    expected_lines = [f'"{country}" \t "{hits / n}"' for _, country, hits, n in RANKING]
    assert read_output_lines(output / "ranking") == expected_lines
    assert [
        "more.warc.gz" in line for line in read_output_lines(output / "damaged_files")
    ] == [True]

    jobs.write_ratio_report(spark, f"{tmp_path}/in.warc.gz", str(output))
    assert read_output_lines(output / "ranking") == expected_lines[-1:]
    assert read_output_lines(output / "damaged_files") == []


def test_built_in_lookup(spark):
    rows = collect_sorted_rows(built_in_countries(spark))
    lookup = dict(rows)
    assert len(lookup) == len(rows) == 291
    assert lookup["uk"] == lookup["gb"] and lookup["рф"] == "Russia" and "cat" in lookup
    assert not {"com", "xn--p1ai"} & set(lookup)


def test_rerunning_crawl_overwrites_only_its_counts(spark, odd_tables, tmp_path):
    records, countries = load_crawl_tables(spark, odd_tables)
    stored_df = jobs.store_crawl_counts(records, countries, str(tmp_path))
    other_crawl_rows = collect_sorted_rows(stored_df.filter("crawl != '01'"))

    rerun_df = records.filter("crawl = '01' AND url LIKE '%.xb/'")
    stored_df = jobs.store_crawl_counts(rerun_df, countries, str(tmp_path))
    assert collect_sorted_rows(stored_df.filter("crawl != '01'")) == other_crawl_rows
    assert collect_sorted_rows(stored_df.filter("crawl = '01'").select("tld")) == [
        ("xb",)
    ]


def test_site_table_upsert_is_order_independent_and_idempotent(
    spark, odd_tables, tmp_path
):
    records, countries = load_crawl_tables(spark, odd_tables)
    for crawl in ["2024/06", "01", "2024/06", "1"]:
        table = jobs.merge_crawls(
            records.filter(F.col("crawl") == crawl), countries, str(tmp_path)
        )
    assert_matches_sql(table, sql.SITE_TABLE_UPSERT, odd_tables)


def item(code, name, attributes=""):
    return f"<li{attributes}><a href='#'>{code}</a> – <a>{name}</a></li>"


def content(*items):
    return f"<div class='wide mw-parser-output'><ul>{''.join(items)}</ul></div>"


@pytest.fixture
def list_tables(tmp_path):
    decoy = item(".no", "Decoy")
    edge_case_html = (
        f"{content(decoy)}<![odd]><ul><li><DIV class=mw-parser-output>{decoy}<ol>{decoy}</ol>"
        f"<ul class=toc>{decoy}<li class=group><ul>{item('.x.a', 'Alpha')}</ul></li></ul>"
        f"<div><ul class=''>{item('.xb', ' <b>B</b>eta &amp; d&#39;Or', ' class')}"
        f"{item('.no', 'Decoy', ' class=x')}<li><a>.lonely</a></li><!-- {decoy} -->"
        f"<li><a>.xc</a><ol>{item('Gamma', 'Inner')}</ol></li></ul></div></DIV></li>{decoy}</ul>"
    )
    pages = [
        (1, 5, edge_case_html),
        (
            2,
            5,
            content(
                item(".xa", "Earlier on page"),
                item(".xa", "People's Republic of China"),
            ),
        ),
        (3, 4, content(item(".xa", "Older"))),
        (4, 9, f"<div class='mw-parser-output-old'><ul>{decoy}</ul></div>"),
        (5, 9, None),
        (
            6,
            9,
            content(decoy, f"<li class=x>{content(item('.xd', 'Nested'))}</li>", decoy),
        ),
    ]
    rows = [
        {"page_id": i, "fetched_at": at(time), "html": page} for i, time, page in pages
    ]
    add_rows(tmp_path, "tld_list_pages", rows)
    stored = {"xa": "China", "xc": "gamma", "xz": "Zed"}
    add_rows(
        tmp_path, "country_tlds", [{"tld": k, "country": v} for k, v in stored.items()]
    )
    return str(tmp_path)


def test_lookup_is_extracted_and_stored_for_crawl_jobs(spark, list_tables, tmp_path):
    expected = [
        ("Gamma", "Inner", 1),
        ("xa", "China", 3),
        ("xb", " Beta & d'Or", 1),
        ("xc", "Gamma", 1),
        ("xd", "Nested", 1),
    ]
    output = str(tmp_path / "out")
    assert (
        collect_sorted_rows(queries.country_lookup_build(spark, list_tables, output))
        == expected
    )
    assert collect_sorted_rows(read_table(spark, output, "country_tlds")) == [
        row[:2] for row in expected
    ]
    pairs = set(collect_sorted_rows(stages.lookup_from_html_lists(spark, list_tables)))
    superseded = {("xa", name) for name in ["Alpha", "Earlier on page", "Older"]}
    assert pairs == {row[:2] for row in expected} | superseded


def test_builds_lookup_from_generated_pages(spark):
    """In the generated pages, a list item is an entry if and only if its link has an href."""
    input_dir = data_dir("sf0.01")
    pages = read_stored_rows(input_dir, "tld_list_pages")
    pages.sort(key=lambda page: (page["fetched_at"], page["page_id"]))
    entry_pattern = re.compile(
        '<li(?: class="")?><a href.*?>(.*?)</a>.*?<a.*?>(.*?)</a>'
    )
    country_by_tld, page_ids_by_tld = {}, {}
    for page in (page for page in pages if "mw-parser-output" in (page["html"] or "")):
        for code, markup in entry_pattern.findall(page["html"]):
            tld = code.replace(".", "")
            name = html.unescape(re.sub("<.*?>", "", markup))
            country_by_tld[tld] = (
                "China" if name == "People's Republic of China" else name
            )
            page_ids_by_tld.setdefault(tld, set()).add(page["page_id"])
    expected = [
        (tld, country_by_tld[tld], len(page_ids_by_tld[tld])) for tld in country_by_tld
    ]
    assert_same_rows(
        collect_sorted_rows(queries.country_lookup_build(spark, input_dir)), expected
    )


def test_lookup_merge_reports_changes_and_is_idempotent(spark, list_tables, tmp_path):
    assert collect_sorted_rows(
        queries.country_lookup_merge(spark, list_tables, str(tmp_path / "out"))
    ) == [
        ("Gamma", "Inner", None, "inserted"),
        ("xa", "China", "China", "confirmed"),
        ("xb", " Beta & d'Or", None, "inserted"),
        ("xc", "Gamma", "gamma", "updated"),
        ("xd", "Nested", None, "inserted"),
        ("xz", "Zed", "Zed", "kept"),
    ]
    add_rows(
        tmp_path / "out",
        "tld_list_pages",
        read_stored_rows(list_tables, "tld_list_pages"),
    )
    rerun_df = queries.country_lookup_merge(spark, str(tmp_path / "out"))
    assert {row.status for row in rerun_df.collect()} == {"confirmed", "kept"}


def test_lookup_merge_rejects_overwriting_its_input(spark, list_tables):
    with pytest.raises(ValueError, match="lies inside the output"):
        queries.country_lookup_merge(spark, list_tables, list_tables)


def test_store_lookup_rejects_duplicate_tlds(spark, tmp_path):
    lookup_df = spark.createDataFrame(
        [("xa", "One"), ("xa", "Two")], "tld string, country string"
    )
    with pytest.raises(ValueError, match="'xa' 2 times"):
        jobs.store_lookup(lookup_df, str(tmp_path))
    assert not list(tmp_path.iterdir())
