"""Helpers for reading corpus tables and joining results back to their source rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Project ``docs`` to ``doc_id``, non-null ``text``, a join ``key`` and the original ``row``.

    Unlike ``doc_id``, the key is safe to join on: it is never null, and rows share it only if both
    ID and text are equal. Nesting the input columns in ``row`` avoids column name collisions.
    Invalid UTF-8 is replaced with U+FFFD.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        doc_id,
        F.make_valid_utf8(text).alias("text"),
        F.struct(doc_id, F.xxhash64(text).alias("text_hash")).alias("key"),
        F.struct("*").alias("row"),
    )


def replace_text(df: DataFrame, condition: Column, new_text: Column) -> DataFrame:
    """Unnest ``with_doc_key`` rows, updating ``text`` and ``n_chars`` where ``condition`` holds."""
    df = df.select("row", F.when(condition, new_text).alias("text"))
    row = F.col("row").withField("text", F.coalesce("text", "row.text"))
    if "n_chars" in df.schema["row"].dataType.names:
        row = row.withField("n_chars", F.coalesce(F.length("text"), "row.n_chars"))
    return df.select(row.alias("row")).select("row.*")
