"""Test that streaming output is independent of micro-batch boundaries and restarts."""

import os
import random
import time

import pytest
from pyspark.errors import StreamingQueryException

from gleaner.operators.registers import get_address_points, get_artwork_points
from gleaner.plans.streams import queries, sql
from gleaner.sources.archives import stream_archives
from gleaner.sources.feeds import stream_lines
from gleaner.sources.merge_table import MergeTable
from gleaner.sources.tables import read_table, stream_table
from gleaner.streaming import clicks, crawl, geo, text, trades
from gleaner.streaming.runner import BACKFILL, Schedule
from tests.support import (
    add_rows,
    assert_matches_sql,
    at,
    collect_sorted_rows,
    read_stored_rows,
)
from tests.warc import sites


def sales(feed, output, schedule):
    return trades.record_sales(feed, output, schedule)[0].drop("sent_at")


def delete_last_commit(output):
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = output / "checkpoint" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def run_in_pieces(spark, odd_tables, tmp_path):
    """Run a job on randomly ordered rows in three batches, with a crash and restart after the second."""

    def run(job, table):
        rows = read_stored_rows(odd_tables, table)
        random.Random(0).shuffle(rows)
        output = tmp_path / "out"
        add_rows(tmp_path, table, rows[0::3])
        add_rows(tmp_path, table, rows[1::3])
        stream = stream_table(spark, str(tmp_path), table, files_per_batch=1)
        assert not job(stream, str(output), BACKFILL).isEmpty()
        delete_last_commit(output)
        add_rows(tmp_path, table, rows[2::3])
        return job(stream, str(output), BACKFILL)

    return run


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (sales, "trade_feed", sql.STREAM_TRANSACTIONS),
        (trades.track_window_totals, "trade_feed", sql.STREAM_SLIDING_SUM),
        (trades.track_leaders, "trade_feed", sql.STREAM_TOP_MATERIALS),
        (trades.closed_window_leaders, "trade_feed", sql.STREAM_CLOSED_WINDOW_LEADERS),
        (trades.track_gold_by_time_of_sale, "trade_feed", sql.STREAM_EVENT_TIME_GOLD),
        (trades.track_item_totals, "trade_feed", sql.STREAM_ITEM_TOTALS_UPSERT),
        (text.track_word_counts, "corpus_lines", sql.STREAM_WORD_COUNT),
    ],
    ids=[
        "sales",
        "window totals",
        "leaders",
        "closed",
        "time of sale",
        "item totals",
        "words",
    ],
)
def test_output_matches_sql_across_batches_and_restarts(
    run_in_pieces, odd_tables, job, table, statement
):
    assert_matches_sql(run_in_pieces(job, table), statement, odd_tables)


def test_artwork_matches_survive_a_restart(spark, run_in_pieces, odd_tables):
    addresses = get_address_points(read_table(spark, odd_tables, "city_addresses"))
    matches = run_in_pieces(
        lambda stream, *args: geo.track_matches(
            get_artwork_points(stream), addresses, *args
        ),
        "street_artworks",
    )
    assert_matches_sql(matches, sql.STREAM_ARTWORK_MATCHES, odd_tables)


def test_initial_ratings_are_counted_once_across_restarts(
    spark, run_in_pieces, odd_tables
):
    history = read_table(spark, odd_tables, "job_clicks_train")
    ratings = run_in_pieces(
        lambda stream, *args: clicks.track_ratings(stream, history, *args),
        "job_clicks_val",
    )
    assert_matches_sql(ratings, sql.STREAM_VACANCY_RATINGS, odd_tables)


@pytest.mark.parametrize("merges_before_crash", [1, 2])
def test_batch_recovers_from_crash_between_table_merges(
    spark, tmp_path, monkeypatch, merges_before_crash
):
    sale = {"line": "rune axe was sold for 5", "received_at": at(100)}
    rows = [
        sale | {"line_id": 1, "sent_at": at(70)},
        sale | {"line_id": 2, "sent_at": at(69)},
    ]
    add_rows(tmp_path, "trade_feed", rows * 2)
    stream = stream_table(spark, str(tmp_path), "trade_feed")
    output = str(tmp_path / "out")

    original_merge = MergeTable.merge
    merge_results = []

    def merge_then_crash(*args):
        merge_results.append(original_merge(*args))
        if len(merge_results) == merges_before_crash:
            raise RuntimeError("stop")

    with monkeypatch.context() as patch:
        patch.setattr(MergeTable, "merge", merge_then_crash)
        with pytest.raises(StreamingQueryException):
            trades.track_gold_by_time_of_sale(stream, output, BACKFILL)

    totals = trades.track_gold_by_time_of_sale(stream, output, BACKFILL)
    assert collect_sorted_rows(totals) == [(75, "rune", 5, 1), (80, "rune", 5, 1)]
    out_of_range_sales = trades.out_of_range_sales_table(spark, output).read()
    assert collect_sorted_rows(out_of_range_sales) == [
        (2, at(100), at(69), "rune", "axe", 5)
    ]


def test_open_windows_wait_for_flush_and_late_sales_update_closed_windows(
    spark, tmp_path
):
    output = tmp_path / "out"

    def run(*events, flush=False):
        lines = [
            {"received_at": at(t), "line": f"{material} axe was sold for 5"}
            for t, material in events
        ]
        add_rows(tmp_path, "trade_feed", lines)
        feed = stream_table(spark, str(tmp_path), "trade_feed")
        trades.closed_window_leaders(feed, str(output), BACKFILL, k=1, flush=flush)
        return collect_sorted_rows(
            trades.leaders_table(spark, str(output)).read().drop("rank")
        )

    assert run((10, "rune"), (15, "iron")) == [(15, "rune", 5, 0)]
    delete_last_commit(output)
    assert run((16, "rune"), (20, "iron")) == [(15, "rune", 5, 0), (20, "rune", 10, 1)]
    updated_leaders = [(10, "late", 5, 2), (15, "late", 5, 2), (20, "rune", 10, 1)]
    assert run((6, "late"), flush=True) == [
        *updated_leaders,
        (25, "iron", 10, 2),
        (30, "iron", 5, 2),
    ]
    assert run((21, "iron"))[-2:] == [(25, "iron", 10, 2), (30, "iron", 5, 2)]
    assert run(flush=True)[-2:] == [(25, "iron", 15, 4), (30, "iron", 10, 4)]


def test_timed_run_logs_leaders_per_batch(spark, tmp_path):
    for second, line in [
        (1, "rune axe was sold for 5"),
        (6, "iron axe was sold for 9"),
    ]:
        add_rows(tmp_path, "trade_feed", [{"received_at": at(second), "line": line}])
        time.sleep(0.01)
    log = queries.stream_leaders_by_batch(
        spark, str(tmp_path), files_per_batch=1, seconds=1
    )
    assert collect_sorted_rows(
        log.select("batch", "window_end", "rank", "material")
    ) == [
        *((0, 5, 1, "rune"), (0, 10, 1, "rune")),
        *((1, 10, 1, "iron"), (1, 10, 2, "rune"), (1, 15, 1, "iron")),
    ]


def test_replay_deduplication_reads_only_matching_time_buckets(
    spark, tmp_path, monkeypatch
):
    def run(*days):
        sale = {"line": "rune axe was sold for 5"}
        timestamps = {day: at(day * 86400) for day in days}
        lines = (
            sale | {"line_id": i, "received_at": t, "sent_at": t}
            for i, t in timestamps.items()
        )
        add_rows(tmp_path, "trade_feed", lines)
        feed = stream_table(spark, str(tmp_path), "trade_feed")
        return trades.track_gold_by_time_of_sale(feed, str(tmp_path / "out"), BACKFILL)

    original_read_buckets = trades.read_buckets
    ids_read = []

    def spy_read_buckets(*args):
        df = original_read_buckets(*args)
        ids_read.extend((row.batch, row.line_id) for row in df.collect())
        return df

    run(*range(30))
    monkeypatch.setattr(trades, "read_buckets", spy_read_buckets)
    assert [row[-1] for row in collect_sorted_rows(run(0, 29, 30))] == [1] * 2 * 31
    assert sorted(ids_read) == [(0, 0), (0, 29), (1, 0), (1, 29), (1, 30)]

    seen_ids = spark.read.parquet(str(tmp_path / "out" / "seen_ids"))
    assert collect_sorted_rows(
        seen_ids.filter("batch = 0").select("line_id")
    ) == collect_sorted_rows(spark.range(30))


def test_ratios_are_published_as_archives_arrive(spark, tmp_path):
    countries = spark.createDataFrame(
        [("xa", "Alpha"), ("xb", "Beta")], ["tld", "country"]
    )
    input_dir = tmp_path / "inbox"
    output = tmp_path / "out"
    input_dir.mkdir()

    def run():
        frames = stream_archives(spark, str(input_dir), files_per_batch=1)
        return collect_sorted_rows(
            crawl.track_ratios(frames, countries, str(output), BACKFILL, min_sites=4)
        )

    (input_dir / "1.warc").write_bytes(
        sites("xa", 1, 4) + sites("xb", 1, 3) + sites("com", 1, 9)
    )
    assert run() == [("xa", "Alpha", 4, 1, 0.25)]

    # Overwrite the processed archive so that reprocessing it would change the result.
    (input_dir / "1.warc").write_bytes(sites("xa", 99, 99))
    (input_dir / "2.warc").write_bytes(
        sites("xa", 2, 2) + sites("xb", 0, 5) + b"cut off"
    )
    expected = [("xa", "Alpha", 4, 2, 0.5), ("xb", "Beta", 5, 1, 0.2)]
    assert run() == expected
    delete_last_commit(output)
    assert run() == expected
    [(path, _, reason)] = collect_sorted_rows(
        crawl.damaged_files_table(spark, str(output)).read()
    )
    assert path.endswith("/2.warc") and reason == "no record starts here"


def test_timed_run_waits_for_input_until_timeout(spark, tmp_path):
    (tmp_path / "lines").mkdir()
    start = time.monotonic()
    lines = stream_lines(spark, str(tmp_path / "lines"))
    counts = text.track_word_counts(lines, str(tmp_path / "out"), Schedule.timed(2))
    assert time.monotonic() - start >= 2
    assert collect_sorted_rows(counts) == [] and not spark.streams.active


def test_new_file_with_old_modification_time_is_processed(spark, tmp_path):
    input_dir = tmp_path / "lines"
    output = str(tmp_path / "out")
    input_dir.mkdir()
    (input_dir / "new.txt").write_text("new\n")
    text.track_word_counts(stream_lines(spark, str(input_dir)), output, BACKFILL)
    (input_dir / "old.txt").write_text("old\n")
    one_year_ago = time.time() - 365 * 86400
    os.utime(input_dir / "old.txt", (one_year_ago, one_year_ago))
    counts = text.track_word_counts(
        stream_lines(spark, str(input_dir)), output, BACKFILL
    )
    assert collect_sorted_rows(counts) == [("new", 1), ("old", 1)]


def test_socket_and_file_sources_have_same_schema(spark, tmp_path):
    # The stream is never started, so nothing connects to this placeholder address.
    socket_stream = stream_lines(spark, "socket://feed.example:9999")
    assert (
        socket_stream.isStreaming
        and socket_stream.dtypes == stream_lines(spark, str(tmp_path)).dtypes
    )


def test_stream_resumes_remaining_input_after_timeout(spark, tmp_path):
    for number in range(12):
        add_rows(tmp_path, "corpus_lines", [{"line": f"every {number:02}"}])
    lines = stream_table(spark, str(tmp_path), "corpus_lines", files_per_batch=1)
    partial_counts = text.track_word_counts(
        lines, str(tmp_path / "out"), Schedule(interval=None, seconds=1)
    )
    assert not partial_counts.isEmpty()
    counts = text.track_word_counts(lines, str(tmp_path / "out"), BACKFILL)
    assert collect_sorted_rows(counts) == [
        (f"{number:02}", 1) for number in range(12)
    ] + [("every", 12)]
