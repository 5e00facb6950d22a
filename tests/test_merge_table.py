"""Tests for Parquet upserts: atomicity, idempotency and compaction of accumulated merges."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from gleaner.sources import merge_table
from gleaner.streaming.text import word_counts_table
from tests.support import collect_sorted_rows


def words(spark, *values):
    word_col = F.explode(F.lit(list(values))).alias("word")
    return spark.range(1, numPartitions=1).select(word_col, F.expr("1L AS n"))


def test_table_is_empty_before_first_merge(spark, tmp_path):
    df = word_counts_table(spark, str(tmp_path)).read()
    assert (df.columns, collect_sorted_rows(df)) == (["word", "n"], [])


def test_replayed_merge_is_skipped(spark, tmp_path):
    assert word_counts_table(spark, str(tmp_path)).merge(words(spark, "a", "a"), 0)
    reopened_table = word_counts_table(spark, str(tmp_path))
    assert not reopened_table.merge(words(spark, "a", "a"), 0)
    assert reopened_table.merge(words(spark, "a", "b"), 1)
    assert collect_sorted_rows(reopened_table.read()) == [("a", 3), ("b", 1)]


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = word_counts_table(spark, str(tmp_path))
    table.merge(words(spark, "a"), 0)
    with pytest.raises(SparkRuntimeException):
        table.merge(
            words(spark, "b").withColumn("n", F.raise_error("stop").cast("bigint")), 1
        )
    # Simulate a failure after writing the data files but before writing the _SUCCESS marker.
    table.merge(words(spark, "b"), 1)
    next(tmp_path.glob("*/merges-1-1-*/_SUCCESS")).unlink()
    assert collect_sorted_rows(table.read()) == [("a", 1)]

    table.merge(words(spark, "b"), 1)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 1)]


def test_compaction_preserves_rows_and_deletes_only_current_run_dirs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merge_table, "FOLD_WIDTH", 3)
    word_counts_table(spark, str(tmp_path)).merge(words(spark, "earlier run"))
    [previous_run_dir] = tmp_path.glob("*/merges-*")

    table = word_counts_table(spark, str(tmp_path))
    for merge_number in range(1, 13):
        snapshot_df = table.read()
        table.merge(words(spark, "every", f"only {merge_number}"))
        assert snapshot_df.agg(F.sum("n")).first()[0] == 2 * merge_number - 1

    expected = {"earlier run": 1, "every": 12} | {f"only {n}": 1 for n in range(1, 13)}
    assert dict(collect_sorted_rows(table.read())) == expected
    assert len({file.rsplit("/", 1)[0] for file in table.read().inputFiles()}) == 3
    assert previous_run_dir.exists() and len(list(tmp_path.glob("*/merges-*"))) <= 6


def test_default_merge_appends_rows_and_coalesces_files(spark, tmp_path):
    table = merge_table.MergeTable(spark, str(tmp_path), "id bigint")
    table.merge(spark.range(20, numPartitions=20))
    table.merge(spark.range(20, numPartitions=20))
    assert (table.read().count(), len(table.read().inputFiles())) == (40, 2)


def test_lists_obsolete_folders_after_restarts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merge_table, "FOLD_WIDTH", 3)
    for _ in range(4):
        word_counts_table(spark, str(tmp_path)).merge(words(spark, "a"))
    table = word_counts_table(spark, str(tmp_path))
    obsolete_dirs = sorted(map(str, tmp_path.glob("*/merges-?-[01]-*")))
    assert table.obsolete_folders() == obsolete_dirs and len(obsolete_dirs) == 2
    assert not any(
        path in file for path in obsolete_dirs for file in table.read().inputFiles()
    )
