"""Read a directory of text files and write counts as TSV, overwriting any previous output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gleaner.operators.words import (
    KEYWORDS,
    count_first_matches,
    count_words,
    sum_keyword_counts,
)
from gleaner.sources.delimited import read_counts, read_lines, write_counts
from gleaner.storage import validate_output_paths


def write_word_counts(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Count the words under ``source``, write the counts to ``output`` and read them back."""
    validate_output_paths(spark, source, output)
    write_counts(count_words(read_lines(spark, source)), output)
    return read_counts(spark, output)


def write_keyword_counts(
    spark: SparkSession, source: str, output: str, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Count the keywords under ``source``, write the counts to ``output`` and read them back.

    Each word counts only towards the first keyword it matches.
    """
    validate_output_paths(spark, source, output)
    write_counts(
        count_first_matches(read_lines(spark, source), keywords), output, key="keyword"
    )
    return read_counts(spark, output, key="keyword")


def sum_stored_keyword_counts(
    spark: SparkSession, counts_path: str, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Sum stored word counts across each keyword's variants, without rereading the source text."""
    return sum_keyword_counts(read_counts(spark, counts_path), keywords)
