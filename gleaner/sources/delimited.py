"""I/O for CSV exports, directories of text files and the two plain-text report formats."""

import re
from collections import defaultdict
from collections.abc import Collection
from contextlib import closing
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gleaner.operators.layout import repartition_if_needed
from gleaner.storage import glob_escape, resolve_hadoop_path

# A quote is escaped by doubling it. Without the last option, Spark drops NULs in quoted values.
CSV_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}

_HEADER_LINE = re.compile(rb'(?:"[^"]*"|[^\r\n])*+(\r\n|\r|\n)')
_HEADER_BYTES = 1 << 16


def read_csv(
    spark: SparkSession,
    path: str,
    infer_types: bool = False,
    text_columns: Collection[str] = (),
    multiline: bool = True,
    id_column: str | None = None,
) -> DataFrame:
    """Read RFC 4180 files with a header. All columns are strings unless ``infer_types`` is set.

    ``text_columns`` (lowercase names) always stay strings, for values whose formatting matters:
    schema inference would turn the name ``007`` into 7. Files whose quoted values may contain line
    breaks aren't splittable, so each is parsed by one task and then repartitioned. Pass
    ``multiline=False`` to parallelize parsing too. If ``id_column`` is missing from the files, it
    is added as a monotonically increasing ID.
    """
    options = CSV_DIALECT | {"multiLine": multiline}
    inferred_df = spark.read.csv(path, inferSchema=infer_types, **options)
    options["schema"] = StructType(
        [
            (
                StructField(field.name, StringType())
                if field.name.lower() in text_columns
                else field
            )
            for field in inferred_df.schema
        ]
    )
    # If Spark auto-detects the line separator, it also normalizes line breaks in quoted values.
    files_by_sep = defaultdict(list)
    for file in map(unquote, inferred_df.inputFiles()):
        files_by_sep[_detect_line_separator(spark, file) if multiline else None].append(
            glob_escape(file)
        )
    dfs = (
        spark.read.csv(paths, lineSep=sep, **options)
        for sep, paths in files_by_sep.items()
    )
    df = reduce(DataFrame.union, dfs) if files_by_sep else inferred_df
    if id_column and id_column not in map(str.lower, df.columns):
        df = df.withColumn(id_column, F.monotonically_increasing_id())
    return repartition_if_needed(df)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under ``path`` as one row per line, with ``file_name`` and ``line``."""
    return spark.read.text(path, recursiveFileLookup=True).select(
        F.url_decode(
            F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
        ).alias("file_name"),
        F.col("value").alias("line"),
    )


def write_counts(counts_df: DataFrame, path: str, key: str = "word") -> None:
    """Overwrite ``path`` with tab-separated ``key`` and ``n``, without quoting or escaping."""
    counts_df.select(F.concat_ws("\t", key, "n")).write.mode("overwrite").text(path)


def read_counts(spark: SparkSession, path: str, key: str = "word") -> DataFrame:
    """Read the output of ``write_counts``."""
    return spark.read.text(path).select(
        F.substring_index("value", "\t", 1).alias(key),
        F.substring_index("value", "\t", -1).cast("bigint").alias("n"),
    )


def write_quoted_ranking(ranking_df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a quoted country and ratio per line, ordered by ``position``."""
    line = F.format_string('"%s" \t "%s"', "country", F.col("ratio").cast("string"))
    ranking_df.orderBy("position").select(line).write.mode("overwrite").text(path)


def read_quoted_ranking(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_quoted_ranking``."""
    pattern = '(?s)^"(.*)" \t "([^"]*)"$'
    return spark.read.text(path).select(
        F.regexp_extract("value", pattern, 1).alias("country"),
        F.regexp_extract("value", pattern, 2).cast("double").alias("ratio"),
    )


def _detect_line_separator(spark: SparkSession, file: str) -> str:
    """Detect the line separator from the header of a CSV file, which may be compressed."""
    filesystem, path = resolve_hadoop_path(spark, file)
    codecs = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        filesystem.getConf()
    )
    codec = codecs.getCodec(path)
    stream = filesystem.open(path)
    with closing(codec.createInputStream(stream) if codec else stream) as content:
        header = _HEADER_LINE.match(content.readNBytes(_HEADER_BYTES))
    return header[1].decode() if header else "\n"
