"""Input tables for the queries, each a file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from gleaner.sources.feeds import FILES_PER_BATCH, file_stream_reader

_CLICKS = (
    "click_id bigint, clicked_at timestamp, candidate_number bigint, vacancy_number bigint, "
    "function_name string, ecom_action int"
)

SCHEMAS = {
    "warc_files": "file_path string, landed_at timestamp, content binary",
    "warc_sequence_pairs": "seq_file string, record_key bigint, record_text string",
    "crawl_records": (
        "record_id bigint, crawl string, warc_type string, fetched_at timestamp, url string, "
        "ip_address string, http_status int, content_type string, redirect_to string, "
        "payload binary"
    ),
    "country_tlds": "tld string, country string",
    "tld_list_pages": "page_id bigint, fetched_at timestamp, html string",
    "city_addresses": (
        "address_id bigint, straat string, huisnummer string, wijk_oms string, "
        "x_coord string, y_coord string"
    ),
    "street_artworks": (
        "artwork_id bigint, naam string, materiaal string, omschrijving string, "
        "bouwjaar string, latitude string, longitude string"
    ),
    "trade_feed": "line_id bigint, received_at timestamp, sent_at timestamp, line string",
    "corpus_lines": "file_name string, line_no bigint, line string",
    "documents": "doc_id bigint, text string, lang string",
    "job_clicks_train": _CLICKS,
    "job_clicks_val": _CLICKS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_crawls(df: DataFrame, path: str) -> DataFrame:
    """Overwrite only the ``crawl`` partitions present in ``df`` and return the full table."""
    writer = df.write.partitionBy("crawl").option("partitionOverwriteMode", "dynamic")
    writer.mode("overwrite").parquet(path)
    # Spark reads an empty partition value back as null.
    return df.sparkSession.read.schema(df.schema).parquet(path).fillna({"crawl": ""})


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read one table as a stream: existing files first, then new files as they arrive."""
    # The file source treats a plain path as a directory, while a glob can also match a single file.
    pattern = f"{data_dir}/{{{name}}}.parquet"
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(pattern)
    )
