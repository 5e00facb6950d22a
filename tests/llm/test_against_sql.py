"""Check that every corpus report with an SQL equivalent matches the DuckDB result."""

from gleaner.llm import queries, sql
from tests.support import assert_matches_sql, data_dir, parametrize_queries_with_sql


@parametrize_queries_with_sql(sql, queries)
def test_report_matches_duckdb(spark, query, statement):
    assert_matches_sql(query(spark, data_dir("sf0.01")), statement, data_dir("sf0.01"))
