"""Tests for column expressions against hand-computed expected values."""

import ipaddress
import random

import pytest
from pyspark.sql import functions as F

from gleaner.functions import coordinates, headers, html, numbers, text, urls
from tests.warc import BOOTSTRAP_LINK


@pytest.fixture
def check(spark):
    def assert_results(column_fn, cases, data_type="string"):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {data_type}"
        )
        results = [
            row[0] for row in input_df.select(column_fn(F.col("value"))).collect()
        ]
        assert dict(zip(cases, results)) == cases

    return assert_results


def test_host_tld_preserves_case_and_port(check):
    cases = {
        "http://a.nl./x": "nl",
        "http://a.nl:80/": "nl:80",
        "http://A.NL/": "NL",
        "dns:nl": "",
    }
    check(lambda url: urls.host_tld(urls.url_host(url)), cases | {None: ""})


def test_canonical_host(check):
    cases = {
        "u:p@WWW.A.nl.:80": "a.nl",
        "www.www.a.nl": "www.a.nl",
        "a.nl?x=@b": "a.nl",
        "É.nl": "É.nl",
    }
    check(urls.canonical_host, cases)


def test_uri_grammar(check):
    valid = [
        "dns:a.xa",
        "x:",
        "file:///a",
        "http://u:p@a.xa:/b//c?d=/?#e?",
        "http://a/%4a",
        "a+b.c-d:/",
        "http://[v1.a:b]/",
        "http://[::1]:80",
        "http://a.xa/" + "a/%20" * 20_000,
    ]
    invalid = [
        "",
        "/relative",
        "//a.xa",
        "1a:b",
        "http://a.xa/ b",
        "http://é.xa/",
        "http://a/%4",
        "x:%zz",
        "http://a:b/",
        "http://a@b@c/",
        "http://a/#b#c",
        "http://a/[b]",
        "http://[::1",
        "x:a\n",
    ]
    check(
        urls.is_uri,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False) | {None: None},
    )


def test_ipv6_validation_matches_standard_library(check):
    def is_ipv6_address(candidate):
        try:
            return bool(ipaddress.IPv6Address(candidate).packed)
        except ValueError:
            return False

    rng = random.Random(0)
    groups = ["0", "ab", "FFFF", "1", "2", "3", "", "", "12345", "1.2.3.4", "1.2.3.256"]
    hosts = {":".join(rng.choices(groups, k=rng.randint(2, 10))) for _ in range(4000)}
    check(urls.is_uri, {f"http://[{host}]/": is_ipv6_address(host) for host in hosts})


def test_invalid_utf8_replacement_matches_python(check):
    rng = random.Random(0)
    boundary_bytes = b"A\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe2\xed\xf0\xf4\xf5\xff"
    samples = [bytes(rng.choices(boundary_bytes, k=5)) for _ in range(2000)]
    check(
        text.decode_utf8,
        {data: data.decode(errors="replace") for data in samples},
        "binary",
    )


def test_strict_link_extraction(check):
    single_quoted = "<link rel='stylesheet' href='a.css' />"
    cases = {
        single_quoted: [single_quoted],
        '<link href="a.css" rel="stylesheet"/>': [],
        '<link rel="stylesheet" href="a.css">': [],
        '<link rel="stylesheet"\nhref="a.css"/>': [],
        f"{BOOTSTRAP_LINK}<br/> tail": [f"{BOOTSTRAP_LINK}<br/>"],
        f'<link rel="stylesheet">\n{BOOTSTRAP_LINK}\r{single_quoted}': [
            BOOTSTRAP_LINK,
            single_quoted,
        ],
    }
    check(html.BOOTSTRAP_RULE.links, cases)


def test_custom_stylesheet_and_link_pattern(check):
    rule = html.StylesheetRule(["bulma.css"], opening="<link ", closing=">")
    check(
        rule.matches_page,
        {"<link href=bulma.css>": True, "<link href=bulmaxcss>": False},
    )


def test_unclosed_tags_and_comments_do_not_cause_quadratic_search(check):
    page = '<!-- <link rel="stylesheet" bootstrap.css ' * 100_000
    check(html.BOOTSTRAP_RULE.matches_page, {page: False})
    check(html.BOOTSTRAP_RULE.matches_tolerantly, {page: False})


def test_page_head_ends_at_first_lowercase_body_tag(check):
    cases = {
        b"a<body>b<body": "a",
        b"a<BODY>b": "a<BODY>b",
        b"a\xffb": "a\ufffdb",
        None: "",
    }
    check(html.page_head, cases, "binary")


def test_bootstrap_version(check):
    cases = {
        "bootstrap/4.10.0-beta/bootstrap.css?ver=1.2": "4.10.0",
        "bootstrap-4/bootstrap.min.css?ver=1.2.": "1.2",
        "Bootstrap@5.0/bootstrap.css?v=1.2": "unknown",
    }
    check(html.bootstrap_version, cases)


def test_media_type(check):
    check(
        headers.media_type,
        {"Text/HTML ; x": "text/html ", "É/a": "é/a", ";": "", "": None},
    )


def test_dutch_number_parses_prefix_and_other_parsers_require_full_match(check):
    cases = {"1.234,5": 1234.5, "12abc": 12.0, "n/a": 0.0, None: 0.0}
    check(numbers.dutch_number, cases | {"1.5": 15.0, " 1": 0.0, "-,5": -0.5})
    check(
        numbers.comma_decimal,
        dict.fromkeys([*cases, "NaN", "1e999"]) | {" -1,5e1 ": -15.0},
    )
    check(
        numbers.whole_number,
        {" +7 ": 7, "1973.5": None, "2147483648": None, "7\n": None},
    )


def test_keyword_matching_is_case_insensitive_for_ascii_only(check):
    cases = {
        "JuliaRomeo": ["romeo", "julia"],
        "Bromeoth,": ["romeo"],
        "Roméo": [],
        "JULİA": [],
    }
    check(lambda word: text.find_keywords(word, ["romeo", "julia"]), cases)
    first_match_cases = {"A.B": "a.b", "axb": "a", "": None}
    check(lambda word: text.find_first_keyword(word, ["a.b", "a"]), first_match_cases)


@pytest.mark.parametrize(
    ("x", "y", "lat", "lon"),
    [
        pytest.param(155000.0, 463000.0, 52.15517440, 5.38720621, id="Amersfoort"),
        pytest.param(120700.723, 487525.501, 52.37453253, 4.88352559, id="Amsterdam"),
        pytest.param(233883.131, 582065.167, 53.21938317, 6.56820053, id="Groningen"),
    ],
)
def test_coordinate_conversion_matches_reference_points(spark, x, y, lat, lon):
    point = spark.createDataFrame(
        [(x, y, lat, lon)], "x double, y double, lat double, lon double"
    )
    conversions = coordinates.rd_to_wgs84("x", "y") | coordinates.wgs84_to_rd(
        "lat", "lon"
    )
    converted = point.withColumns(conversions).first()
    assert (converted.lat, converted.lon) == pytest.approx((lat, lon), abs=1e-6)
    assert (converted.x, converted.y) == pytest.approx((x, y), abs=0.01)
