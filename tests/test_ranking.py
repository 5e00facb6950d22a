"""Test row numbering, free positions and consecutive runs against plain Python implementations."""

import random
from itertools import count, groupby, islice

import pytest
from pyspark.sql import functions as F

from gleaner.operators.ranking import (
    find_first_free_positions,
    find_longest_runs,
    number_rows,
)
from tests.support import MANY_PARTITIONS, collect_sorted_rows, settings


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).withColumn("group", F.col("id") % 3)
    with settings(spark, MANY_PARTITIONS):
        numbered = number_rows(df, [F.desc("group"), "id"], "position", start=10)
    assert numbered.rdd.getNumPartitions() > 1
    sorted_ids = sorted(range(5000), key=lambda i: (-(i % 3), i))
    assert collect_sorted_rows(numbered.select("position", "id")) == list(
        enumerate(sorted_ids, start=10)
    )


def test_number_rows_handles_empty_input(spark):
    assert collect_sorted_rows(number_rows(spark.range(0), ["id"], "position")) == []


@pytest.mark.parametrize("chunk_steps", [1, 7, 10_000])
def test_consecutive_runs_are_merged_across_chunks(spark, chunk_steps):
    rng = random.Random(0)
    steps = {
        key: [s for s in range(-60, 60) if rng.random() < key / 10]
        for key in range(1, 11)
    }
    rows = [(key, step) for key, values in steps.items() for step in values]

    def get_max_run_length(values):
        return max(
            len(list(run))
            for _, run in groupby(enumerate(values), lambda p: p[1] - p[0])
        )

    runs = find_longest_runs(
        spark.createDataFrame(rows, "k int, s bigint"), "k", "s", chunk_steps
    )
    assert collect_sorted_rows(runs) == [
        (key, len(values), get_max_run_length(values)) for key, values in steps.items()
    ]


@pytest.mark.parametrize("k", [1, 10])
def test_first_free_positions_skip_all_occupied_positions(spark, k):
    rng = random.Random(0)
    occupied = {
        key: {p for p in range(300) if rng.random() < key / 50}
        for key in (1, 25, 49, 50)
    }
    occupied[0] = {10**12}
    rows = [
        (key, position) for key, positions in occupied.items() for position in positions
    ]
    expected = [
        (key, position, rank)
        for key in sorted(occupied)
        for rank, position in enumerate(
            islice((p for p in count() if p not in occupied[key]), k), 1
        )
    ]
    free_positions = find_first_free_positions(
        spark.createDataFrame(rows, "key int, position bigint"), "key", k
    )
    assert collect_sorted_rows(free_positions) == expected
