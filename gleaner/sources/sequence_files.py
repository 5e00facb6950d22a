"""Hadoop SequenceFiles with long keys and text values that may not be valid UTF-8.

Spark's built-in ``Text`` conversion replaces invalid bytes, so pairs are read and written in
serialized form: a key is eight big-endian bytes, and a value is prefixed with its length as a VInt.
"""

from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.storage import get_hadoop_conf

# If a VInt's first byte is 0x88 to 0x8F, it isn't the value itself: this constant minus that
# byte gives the number of bytes that follow.
_VINT_LENGTH_MARKER = 0x90
_BYTES_WRITABLE_CLASS = "org.apache.hadoop.io.BytesWritable"
_OUTPUT_CLASS_CONF = {
    "mapreduce.output.seqbinaryoutputformat.key.class": "org.apache.hadoop.io.LongWritable",
    "mapreduce.output.seqbinaryoutputformat.value.class": "org.apache.hadoop.io.Text",
}


def read_sequence_files(
    spark: SparkSession, pattern: str, min_splits: int = 1
) -> DataFrame:
    """Read one row per key-value pair: ``seq_file`` (the file name), ``record_key`` and ``record``.

    Large files are split at their sync markers. Spark reads this format only as an RDD, which is
    converted to a DataFrame inside the JVM, so no record passes through Python.
    """
    jvm = spark._jvm
    bytes_class = jvm.Class.forName(_BYTES_WRITABLE_CLASS)
    input_format = jvm.Class.forName(
        "org.apache.hadoop.mapred.SequenceFileAsBinaryInputFormat"
    )
    job_conf = jvm.org.apache.hadoop.mapred.JobConf(get_hadoop_conf(spark))
    jvm.org.apache.hadoop.mapred.FileInputFormat.setInputPaths(job_conf, pattern)
    pairs = spark._jsc.hadoopRDD(
        job_conf, input_format, bytes_class, bytes_class, min_splits
    )
    encoders = jvm.org.apache.spark.sql.Encoders
    encoder = encoders.tuple(encoders.bean(bytes_class), encoders.bean(bytes_class))
    raw_df = DataFrame(
        spark._jsparkSession.createDataset(pairs.rdd(), encoder).toDF(), spark
    )

    def decode_big_endian(column: str, n_bytes: int) -> Column:
        return F.conv(F.hex(F.substring(column, 1, n_bytes)), 16, -10).cast("bigint")

    first_byte = decode_big_endian("_2.bytes", 1)
    vint_size = (
        F.when(first_byte < 0x80, 1)
        .otherwise(_VINT_LENGTH_MARKER - first_byte + 1)
        .cast("int")
    )
    return raw_df.select(
        F.substring_index(F.input_file_name(), "/", -1).alias("seq_file"),
        decode_big_endian("_1.bytes", 8).alias("record_key"),
        F.substring("_2.bytes", vint_size + 1, F.col("_2.length") - vint_size).alias(
            "record"
        ),
    )


def serialize_pair(key: Column, value: Column) -> tuple[Column, Column]:
    """Serialize a long key and a binary value for ``write_sequence_files``."""

    def encode_big_endian(number: Column, n_bytes: int) -> Column:
        return F.unhex(F.lpad(F.hex(number), 2 * n_bytes, "0"))

    length_prefix = F.lit(bytes([_VINT_LENGTH_MARKER - 4])), encode_big_endian(
        F.octet_length(value), 4
    )
    return encode_big_endian(key, 8), F.concat(*length_prefix, value)


def write_sequence_files(spark: SparkSession, pairs: RDD, path: str) -> None:
    """Write ``serialize_pair`` output to a new directory, with partition ``n`` as ``part-r-n``."""
    fs_settings = {
        k: v for k, v in spark.conf.getAll.items() if k.startswith(("fs.", "dfs."))
    }
    output_format = (
        "org.apache.hadoop.mapreduce.lib.output.SequenceFileAsBinaryOutputFormat"
    )
    pairs.saveAsNewAPIHadoopFile(
        path,
        output_format,
        _BYTES_WRITABLE_CLASS,
        _BYTES_WRITABLE_CLASS,
        conf=fs_settings | _OUTPUT_CLASS_CONF,
    )
