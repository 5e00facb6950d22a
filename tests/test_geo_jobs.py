"""Tests for reading registry CSV exports, registering SQL views and quarantining invalid rows."""

import csv
import random

import pytest

from gleaner.plans.geo import jobs, queries
from gleaner.plans.geo.inputs import load_cleaned_tables
from gleaner.sources.delimited import read_csv
from tests.support import executed_plan, collect_sorted_rows, read_stored_rows

ADDRESS_EXPORT = (
    "STRAAT,WIJK_OMS,X_COORD,Y_COORD\r\n"
    '"Hof, ""de""",Centrum,"155.000,5","463000,0"\r\n'
    'Plein,,"155001,0","463000,0"\r\n'
    'Dijk,Noord ,"155000,0","464000,0"\r\n'
    'Weg,Zuid,n.v.t.,"463000,0"\r\n'
)
ARTWORK_EXPORT = (
    "naam,omschrijving,hoogte,bouwjaar,latitude,longitude\n"
    '007,"Two\nlines, ""quoted""",3,1973,"52,1551744","5,38720621"\n'
    '008,,4,1974.0,"52,1551744","5,38720621"\n'
)


@pytest.fixture
def exports(tmp_path):
    (tmp_path / "addresses.csv").write_bytes(ADDRESS_EXPORT.encode())
    (tmp_path / "artworks.csv").write_bytes(ARTWORK_EXPORT.encode())
    return str(tmp_path / "addresses.csv"), str(tmp_path / "artworks.csv")


def test_schema_inference_is_opt_in(spark, exports):
    assert {data_type for _, data_type in read_csv(spark, exports[1]).dtypes} == {
        "string"
    }
    inferred_df = read_csv(spark, exports[1], infer_types=True, text_columns=["naam"])
    assert collect_sorted_rows(inferred_df)[0][:4] == (
        "007",
        'Two\nlines, "quoted"',
        3,
        1973.0,
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quoted_csv_fields_round_trip(spark, tmp_path, line_end):
    rng = random.Random(0)
    tokens = ['"', ",", "\\", " ", "\t", "\n", "\r", "\r\n", "#", "é", "\0", "a"]
    rows = [
        (
            f"{i:04}",
            *("".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(2)),
        )
        for i in range(3000)
    ]
    with open(tmp_path / "export.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows([("id", "a", "b"), *rows])
    assert collect_sorted_rows(read_csv(spark, str(tmp_path))) == rows


def test_export_is_repartitioned_before_cleaning(spark, exports):
    for cleaned_df in (
        jobs.load_addresses(spark, exports[0]),
        jobs.load_artworks(spark, exports[1]),
    ):
        clean_stage, _, scan_stage = executed_plan(cleaned_df).partition(
            "RoundRobinPartitioning"
        )
        assert (
            "Generate" in clean_stage
            and "FileScan" in scan_stage
            and "Generate" not in scan_stage
        )


def test_exports_without_ids_are_cleaned_and_registered_as_views(spark, exports):
    jobs.load_addresses(spark, exports[0], multiline=False)
    jobs.load_artworks(spark, exports[1])
    assert collect_sorted_rows(
        spark.sql("SELECT address_id, street, quarter, x FROM addresses")
    ) == [
        (0, 'Hof, "de"', "Centrum", 155000.5),
        (1, "Plein", None, 155001.0),
        (2, "Dijk", "Noord ", 155000.0),
    ]
    artworks = spark.sql("SELECT naam, bouwjaar, x, y FROM artworks")
    assert collect_sorted_rows(artworks) == [("007", 1973, 155000.0, 463000.0)]


def test_default_query_is_null_safe_unlike_plain_not_in(spark, exports):
    dfs = jobs.load_artworks(spark, exports[1]), jobs.load_addresses(spark, exports[0])
    not_in_sql = "SELECT quarter FROM addresses WHERE quarter NOT IN (SELECT quarter FROM matches)"
    assert collect_sorted_rows(jobs.run_sql_query(*dfs, not_in_sql)) == []
    assert collect_sorted_rows(
        jobs.run_sql_query(*dfs, queries.QUARTERS_NOT_AMONG_MATCHES)
    ) == [("Noord ",)]


def test_registered_views_can_be_cached(spark, odd_tables):
    jobs.register_views(*load_cleaned_tables(spark, odd_tables), cache=True)
    try:
        assert all(map(spark.catalog.isCached, ["addresses", "artworks", "matches"]))
    finally:
        spark.catalog.clearCache()


def test_every_raw_row_is_cleaned_or_quarantined_unchanged(spark, odd_tables, tmp_path):
    queries.geo_reject_report(spark, odd_tables, str(tmp_path))
    artworks, addresses = load_cleaned_tables(spark, odd_tables)
    for source, table, cleaned_df in [
        ("artwork", "street_artworks", artworks),
        ("address", "city_addresses", addresses),
    ]:
        valid_ids = {row[0] for row in collect_sorted_rows(cleaned_df)}
        raw_rows = sorted(
            tuple(row.values()) for row in read_stored_rows(odd_tables, table)
        )
        quarantine_df = spark.read.parquet(str(tmp_path / f"{source}_rejects")).drop(
            "faults"
        )
        assert collect_sorted_rows(quarantine_df) == [
            row for row in raw_rows if row[0] not in valid_ids
        ]
