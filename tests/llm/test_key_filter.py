"""Test Bloom filter joins against regular joins."""

import pytest

from gleaner.llm.key_filter import MAX_WORDS, bloom_filter_join, split_by_bloom_filter
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize("max_words", [1, MAX_WORDS], ids=["full", "roomy"])
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_matches_regular_join(spark, how, max_words):
    """Both sides contain null, duplicate and unmatched join keys."""
    left_df = spark.range(900).selectExpr("nullif(id % 600, 7) AS key", "id AS own")
    right_df = spark.range(150).selectExpr(
        "nullif(id % 100 * 7, 14) AS key", "id AS finding"
    )
    actual = bloom_filter_join(left_df, right_df, how, max_words=max_words)
    expected = left_df.join(right_df, "key", how)
    assert actual.columns == expected.columns
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def test_merge_copies_deduplicates_and_requires_inner_join(spark):
    left_df = spark.range(900).selectExpr(
        "nullif(id % 600, 7) AS key", "string(id % 600) AS own"
    )
    right_df = spark.range(150).selectExpr(
        "nullif(id % 100 * 7, 14) AS key", "id AS finding"
    )
    actual = bloom_filter_join(left_df, right_df, merge_copies=True)
    assert_same_rows(
        collect_sorted_rows(actual),
        collect_sorted_rows(left_df.distinct().join(right_df, "key")),
    )
    with pytest.raises(ValueError, match="inner"):
        bloom_filter_join(left_df, right_df, "left", merge_copies=True)


def test_false_positive_rate_is_low(spark):
    df = spark.range(20_000).toDF("key")
    candidates, non_matches = split_by_bloom_filter(df, df.filter("key % 10 = 0"))
    assert candidates.filter("key % 10 = 0").count() == 2_000
    assert 17_500 < non_matches.count() == 20_000 - candidates.count()


def test_empty_filter_matches_no_rows(spark):
    df = spark.range(10).toDF("key")
    assert [part.count() for part in split_by_bloom_filter(df, df.limit(0))] == [0, 10]
