"""Word frequency queries over ``corpus_lines`` and ``documents``."""

from pyspark.sql import DataFrame, SparkSession

from gleaner.operators import words
from gleaner.operators.layout import repartition_if_needed
from gleaner.plans.text.stages import stored_word_counts
from gleaner.sources.tables import read_table


def keyword_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each spelling variant of the two keywords."""
    lines = words.filter_keyword_lines(read_table(spark, data_dir, "corpus_lines"))
    return words.find_keyword_variants(words.count_words(lines))


def keyword_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sum each keyword's occurrences across all variants, using word counts stored as TSV."""
    return words.sum_keyword_counts(stored_word_counts(spark, data_dir, output))


def keyword_counts_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's count and first matching line number per file."""
    return words.count_first_matches_per_file(
        read_table(spark, data_dir, "corpus_lines")
    )


def word_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words, grouping case and punctuation variants together."""
    return words.group_variants(
        words.count_words(read_table(spark, data_dir, "corpus_lines"))
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which words make up at least 0.1% of document tokens, without a full word count."""
    return words.estimate_frequent_words(_read_document_lines(spark, data_dir))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct words per language, which indicates the size of a full word count."""
    return words.estimate_vocabulary(_read_document_lines(spark, data_dir), "lang")


def _read_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(
        read_table(spark, data_dir, "documents")
    ).withColumnRenamed("text", "line")
