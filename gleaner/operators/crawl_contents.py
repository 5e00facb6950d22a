"""Crawl content profiling: media types, payload sizes, redirects and word frequencies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleaner.functions.headers import is_html, media_type
from gleaner.functions.text import decode_utf8
from gleaner.functions.urls import url_host
from gleaner.operators.components import connected_components
from gleaner.operators.layout import evaluate_once, lookup_join
from gleaner.operators.pages import with_hosts
from gleaner.operators.quantiles import approximate_quantiles
from gleaner.operators.ranking import top_k
from gleaner.operators.words import count_words
from gleaner.storage import materialize

PERMANENT_REDIRECTS = (301, 308)


def profile_media_types(records: DataFrame) -> DataFrame:
    """Compute response counts, payload sizes and record share per ``crawl`` and media type."""
    totals = (
        _select_responses(records)
        .fillna({"size": 0})
        .groupBy("crawl", "mime")
        .agg(
            F.count("*").alias("n_records"),
            F.sum("size").alias("total_bytes"),
            F.max("size").alias("max_bytes"),
            F.count_if(is_html(F.col("content_type"))).alias("n_as_html"),
        )
    )
    share = F.col("n_records") / F.sum("n_records").over(Window.partitionBy("crawl"))
    return totals.withColumn("record_share", share).select(
        "crawl",
        "mime",
        "n_records",
        "total_bytes",
        "max_bytes",
        "record_share",
        "n_as_html",
    )


def estimate_payload_quantiles(records: DataFrame) -> DataFrame:
    """Estimate payload size quantiles per media type, excluding responses with a null payload."""
    return approximate_quantiles(
        _select_responses(records).dropna(subset="size"), "size", "mime"
    )


def group_hosts_by_redirect(records: DataFrame) -> DataFrame:
    """Group hosts connected by permanent cross-host redirects.

    Returns each host with its group's lexicographically first host and the group size.
    """
    absolute_url_pattern = "^https?://"
    edges = (
        records.filter(F.col("http_status").isin(*PERMANENT_REDIRECTS))
        .filter(
            F.col("url").rlike(absolute_url_pattern)
            & F.col("redirect_to").rlike(absolute_url_pattern)
        )
        .select(
            url_host(F.col("url")).alias("a"), url_host(F.col("redirect_to")).alias("b")
        )
        .filter("a != '' AND b != ''")
    )
    hosts = materialize(connected_components(edges).withColumnRenamed("node", "host"))
    groups = hosts.groupBy("component").agg(
        F.min("host").alias("group_host"), F.count("*").alias("group_size")
    )
    return lookup_join(hosts, groups, "component").drop("component")


def get_top_words_per_country(
    records: DataFrame, countries: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` most frequent words per country in plain-text WARC conversion records."""
    texts = (
        with_hosts(records.filter(F.col("warc_type") == "conversion"))
        .join(countries, "tld")
        .select("country", decode_utf8(F.col("block")).alias("line"))
    )
    top_words = top_k(
        count_words(texts, "country"), ["country"], [F.desc("n"), "word"], k
    )
    return top_words.select("country", "rank", "word", "n")


def _select_responses(records: DataFrame) -> DataFrame:
    return evaluate_once(
        records.filter(F.col("warc_type") == "response"),
        mime=media_type(F.col("content_type")),
        size=F.octet_length("payload").cast("bigint"),
    )
