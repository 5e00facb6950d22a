"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from gleaner.operators.quantiles import approximate_quantiles
from gleaner.operators.site_history import estimate_sites
from gleaner.operators.words import estimate_frequent_words
from gleaner.plans.crawl.inputs import load_crawl_tables
from gleaner.plans.crawl.jobs import store_crawl_sketches
from gleaner.plans.crawl.queries import approx_payload_quantiles, approx_sites_per_tld
from gleaner.plans.crawl.sql import EXACT_SITES_PER_TLD_AND_CRAWL, RESPONSE_SIZES
from gleaner.plans.text.queries import approx_frequent_words, approx_vocabulary_size
from gleaner.plans.text.sql import DOCUMENT_WORD_COUNTS
from gleaner.plans.trades.queries import approx_price_quantiles
from gleaner.plans.trades.sql import PARSED_SALES
from tests.support import connect_duckdb, collect_sorted_rows


def assert_site_estimates(estimates_df, input_dir):
    counts = connect_duckdb(input_dir).sql(EXACT_SITES_PER_TLD_AND_CRAWL).fetchall()
    exact = {row[:2]: row[2:] for row in counts}
    rows = collect_sorted_rows(estimates_df)
    assert len(rows) == len(exact)
    for tld, crawl, est_sites, est_bootstrap in rows:
        assert (est_sites, est_bootstrap) == pytest.approx(
            exact[tld, crawl], rel=0.05, abs=2
        )
        assert 0 <= est_bootstrap <= est_sites


def assert_quantiles(estimates_df, groups):
    values_by_key = {tuple(key): sorted(values) for *key, values in groups}
    rows = collect_sorted_rows(estimates_df)
    assert len(rows) == len(values_by_key)
    for *key, n, p50, p90, p99 in rows:
        values = values_by_key[tuple(key)]
        assert n == len(values) and p50 <= p90 <= p99
        for q, estimate in [(0.5, p50), (0.9, p90), (0.99, p99)]:
            n_below = bisect_left(values, estimate)
            n_at_or_below = bisect_right(values, estimate)
            assert n_below < n_at_or_below
            assert n_below <= (q + 0.005) * n and n_at_or_below >= (q - 0.005) * n


def assert_frequent_words(estimates_df, counts):
    total = sum(counts.values())
    rows = collect_sorted_rows(estimates_df)
    assert {word for word, n in counts.items() if n >= total / 1000} <= {
        row[0] for row in rows
    }
    for word, est_n, n_tokens in rows:
        assert n_tokens == total and counts[word] >= 0.0005 * total
        assert abs(est_n - counts[word]) <= 0.0002 * total


def test_site_estimates(spark, tables):
    assert_site_estimates(approx_sites_per_tld(spark, tables), tables)


def test_sketches_from_separate_runs_can_be_merged(spark, odd_tables, tmp_path):
    records, countries = load_crawl_tables(spark, odd_tables)
    store_crawl_sketches(records.filter("crawl = '1'"), countries, str(tmp_path))
    sketches = store_crawl_sketches(
        records.filter("crawl != '1'"), countries, str(tmp_path)
    )
    assert_site_estimates(estimate_sites(sketches), odd_tables)


def test_payload_quantiles(spark, tables):
    query = f"SELECT mime, list(size) FROM ({RESPONSE_SIZES}) WHERE size IS NOT NULL GROUP BY ALL"
    assert_quantiles(
        approx_payload_quantiles(spark, tables),
        connect_duckdb(tables).sql(query).fetchall(),
    )


def test_price_quantiles(spark, tables):
    query = f"SELECT material, item, list(price) FROM ({PARSED_SALES}) GROUP BY ALL"
    assert_quantiles(
        approx_price_quantiles(spark, tables),
        connect_duckdb(tables).sql(query).fetchall(),
    )


def test_quantiles_for_group_spanning_many_partitions(spark):
    df = spark.range(0, 300_000, numPartitions=24).selectExpr(
        "0 AS key", "id * id % 999983 AS v"
    )
    values = [i * i % 999983 for i in range(300_000)]
    assert_quantiles(approximate_quantiles(df, "v", "key"), [(0, values)])


def test_vocabulary_size(spark, tables):
    query = f"""
        SELECT l.lang, coalesce(sum(n), 0), count(word) FROM (SELECT DISTINCT lang FROM documents) l
        LEFT JOIN ({DOCUMENT_WORD_COUNTS}) c ON l.lang IS NOT DISTINCT FROM c.lang GROUP BY ALL"""
    expected = {
        lang: (n_tokens, pytest.approx(n_words, rel=0.03, abs=2 if n_tokens else 0))
        for lang, n_tokens, n_words in connect_duckdb(tables).sql(query).fetchall()
    }
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(approx_vocabulary_size(spark, tables))
    } == expected


def test_frequent_words(spark, tables):
    counts = connect_duckdb(tables).sql(
        f"SELECT word, sum(n) FROM ({DOCUMENT_WORD_COUNTS}) GROUP BY word"
    )
    assert_frequent_words(approx_frequent_words(spark, tables), dict(counts.fetchall()))


def test_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    n = 1_000_000
    line_expr = F.expr(
        "CASE WHEN id < 1000 THEN 'early' WHEN id % 999 = 0 THEN 'scattered' "
        "WHEN id % 2001 = 1 THEN 'rare' ELSE string(id) END"
    )
    lines_df = spark.range(0, n, numPartitions=5).select(line_expr.alias("line"))
    rows = collect_sorted_rows(estimate_frequent_words(lines_df))
    assert rows == [
        (word, pytest.approx(1000, abs=200), n) for word in ("early", "scattered")
    ]
