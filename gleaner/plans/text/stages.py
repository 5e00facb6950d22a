"""Pipeline stages from text lines to stored word counts, each exposed as a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from gleaner.operators.words import count_words, tokenize
from gleaner.sources.delimited import read_counts, write_counts
from gleaner.sources.tables import read_table
from gleaner.storage import create_scratch_dir


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every token in the corpus with its file name and line number."""
    return tokenize(read_table(spark, data_dir, "corpus_lines"), "file_name", "line_no")


def stored_word_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus word counts as TSV and read them back."""
    path = f"{output or create_scratch_dir(spark, 'words')}/word_counts"
    write_counts(count_words(read_table(spark, data_dir, "corpus_lines")), path)
    return read_counts(spark, path)
