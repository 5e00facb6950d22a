"""End-to-end tests for the CLI commands."""

import pytest

from gleaner.cli import main
from gleaner.plans.catalog import all_queries
from tests.support import read_output_lines, collect_sorted_rows
from tests.warc import response, sites


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a helper that runs a CLI command and collects its result rows."""

    def run_command(*args):
        result_path = tmp_path_factory.mktemp("result") / "rows"
        main([*map(str, args), "--save", str(result_path)])
        return collect_sorted_rows(spark.read.parquet(str(result_path)))

    return run_command


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in").mkdir()
    return tmp_path / "in"


def test_archive_commands(run, inbox, tmp_path):
    (inbox / "a.warc").write_bytes(sites("nl", 1, 4) + b"made-up junk")
    ratio_row = ("nl", "Netherlands", 4, 1, 0.25)
    assert run("ratio-report", inbox, tmp_path / "report", "--min-sites", 4) == [
        (1, *ratio_row)
    ]
    assert read_output_lines(tmp_path / "report" / "ranking") == [
        '"Netherlands" \t "0.25"'
    ]
    options = "--min-sites", 4, "--needles", "x.css"
    streamed_rows = run("follow-archives", inbox, tmp_path / "live", *options)
    assert streamed_rows == [("nl", "Netherlands", 4, 0, 0.0)]
    assert len(run("load-archives", inbox, tmp_path / "records", "--summary")) == 4
    assert [row[1] for row in run("check-archives", inbox, tmp_path / "health")] == [4]


def test_imported_crawls_can_be_queried_and_reimported(run, inbox, tmp_path):
    for label, n_sites in [("2025-01", 2), ("2025-02", 9), ("2025-02", 3)]:
        (inbox / "a.warc").write_bytes(sites("nl", 0, n_sites))
        run("import-crawl", inbox, label, tmp_path)
    profile = run("query", "mime_type_profile", tmp_path)
    assert [(row[0], row[2]) for row in profile] == [("2025-01", 2), ("2025-02", 3)]


def test_sequence_files_command(spark, run, tmp_path):
    pairs = spark.sparkContext.parallelize(
        [(2**40, response("http://a.xa/", "é").decode())], 1
    )
    pairs.saveAsSequenceFile(str(tmp_path / "seq"))
    summary = ("part-00000", 2**40, True, "http://a.xa/", 2, "text/html")
    assert run("sequence-files", tmp_path / "seq") == [summary]


def test_converted_archives_can_be_audited(run, inbox, tmp_path):
    (inbox / "a.warc").write_bytes(response("http://a.xa/", b"\xff"))
    converted = run("convert-archives", inbox, tmp_path / "seq")
    assert [row[1:] for row in converted] == [("part-r-00000", 0, "http://a.xa/")]
    audit = run("sequence-files", tmp_path / "seq" / "pairs", "--audit")
    assert audit == [("part-r-00000", 0, True, None, None, True, True)]


def test_art_sql_command(run, inbox):
    (inbox / "a.csv").write_text(
        "STRAAT,WIJK_OMS,X_COORD,Y_COORD\nHof,Centrum,155000,463000\n"
    )
    (inbox / "k.csv").write_text(
        "naam,bouwjaar,latitude,longitude\nZuil,1973,52.15517,5.3872\n"
    )
    matches = run("art-sql", inbox / "a.csv", inbox / "k.csv", "SELECT * FROM matches")
    assert matches == [("Zuil", "Centrum", 1973)]


def test_text_commands(run, inbox, tmp_path):
    (inbox / "a.txt").write_text("O Romeo, Romeo,\n")
    counts = [("O", 1), ("Romeo,", 2)]
    assert run("word-count", inbox, tmp_path / "counts") == counts
    assert run("keyword-totals", tmp_path / "counts") == [("romeo", 1, 2)]
    assert run("keyword-count", inbox, tmp_path / "keywords", "--keywords", "o") == [
        ("o", 3)
    ]
    assert run("follow-words", inbox, tmp_path / "live") == counts
    assert run("obsolete-folders", tmp_path / "live" / "word_counts") == []


def test_trade_commands(run, inbox, tmp_path, capsys):
    (inbox / "a.txt").write_text("rune axe was sold for 5\nrune axe was lost\n")
    sales = run("follow-sales", inbox, tmp_path / "sales")
    assert [row[1:] for row in sales] == [("rune", "axe", 5)]
    top_materials = run("top-materials", inbox, tmp_path / "leaders")
    assert [row[1:] for row in top_materials] == [(1, "rune", 5)] * 2
    assert capsys.readouterr().out.count("|rune") == 2


def test_saved_model_generates_recommendations_with_newer_clicks(
    run, odd_tables, tmp_path
):
    factors = run("train", f"{odd_tables}/job_clicks_train.parquet", tmp_path / "model")
    recs = run(
        "recommend",
        tmp_path / "model",
        f"{odd_tables}/job_clicks_val.parquet",
        tmp_path,
    )
    assert {row[0] for row in recs} == {row[1] for row in factors if row[0] == "user"}


def test_query_parameters_are_exposed_as_cli_options(run, odd_tables):
    assert run("query", "gold_for_item", odd_tables, "--item", "nothing") == [(0,)]


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(all_queries()) <= set(capsys.readouterr().out.split())
