"""Test that every query with a SQL equivalent returns the same result as DuckDB."""

from gleaner.plans.clicks import queries as click_queries
from gleaner.plans.clicks import sql as click_sql
from gleaner.plans.clicks import stages as click_stages
from gleaner.plans.crawl import queries as crawl_queries
from gleaner.plans.crawl import sql as crawl_sql
from gleaner.plans.crawl import stages as crawl_stages
from gleaner.plans.geo import queries as geo_queries
from gleaner.plans.geo import sql as geo_sql
from gleaner.plans.geo import stages as geo_stages
from gleaner.plans.recommender import queries as recommender_queries
from gleaner.plans.recommender import sql as recommender_sql
from gleaner.plans.streams import queries as stream_queries
from gleaner.plans.streams import sql as stream_sql
from gleaner.plans.text import queries as text_queries
from gleaner.plans.text import sql as text_sql
from gleaner.plans.text import stages as text_stages
from gleaner.plans.trades import queries as trade_queries
from gleaner.plans.trades import sql as trade_sql
from tests.support import assert_matches_sql, parametrize_queries_with_sql


@parametrize_queries_with_sql(crawl_sql, crawl_queries, crawl_stages)
def test_crawl(spark, tables, query, statement):
    assert_matches_sql(query(spark, tables), statement, tables)


@parametrize_queries_with_sql(geo_sql, geo_queries, geo_stages)
def test_street_art(spark, tables, query, statement):
    assert_matches_sql(query(spark, tables), statement, tables)


@parametrize_queries_with_sql(text_sql, text_queries, text_stages)
def test_text(spark, tables, query, statement):
    assert_matches_sql(query(spark, tables), statement, tables)


@parametrize_queries_with_sql(trade_sql, trade_queries)
def test_trades(spark, tables, query, statement):
    assert_matches_sql(query(spark, tables), statement, tables)


@parametrize_queries_with_sql(stream_sql, stream_queries)
def test_streams(spark, tables, query, statement):
    assert_matches_sql(query(spark, tables), statement, tables)


@parametrize_queries_with_sql(click_sql, click_queries, click_stages)
def test_clicks(spark, tables, query, statement):
    assert_matches_sql(query(spark, tables), statement, tables)


@parametrize_queries_with_sql(recommender_sql, recommender_queries)
def test_recommender(spark, tables, query, statement):
    assert_matches_sql(query(spark, tables), statement, tables)
