"""Word counts for DataFrames with a ``line`` text column. Case and punctuation are preserved."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.functions.text import (
    contains_any,
    find_first_keyword,
    find_keywords,
    tokens,
    normalize_word,
)
from gleaner.operators.layout import evaluate_once

KEYWORDS = ("romeo", "julia")
# 2^16 buckets give a standard error of 0.4% and use at most 64 KB per sketch.
VOCABULARY_SKETCH_BITS = 16
SKETCH_MERGE_GROUPS = 256


def tokenize(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each line into one row per token, in the ``word`` column."""
    return lines.select(
        *passthrough_cols, F.explode(tokens(F.col("line"))).alias("word")
    )


def count_words(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Count the occurrences of each ``word`` per group, as ``n``."""
    return (
        tokenize(lines, *group_cols)
        .groupBy(*group_cols, "word")
        .agg(F.count("*").alias("n"))
    )


def filter_keyword_lines(
    lines: DataFrame, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Filter to lines containing a keyword, so keyword counts can skip tokenizing the rest."""
    return lines.filter(contains_any(F.col("line"), keywords, ignore_case=True))


def find_keyword_variants(
    word_counts: DataFrame, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Return the counts of words containing a keyword, with one row per word and ``keyword``."""
    word = F.col("word")
    return word_counts.filter(contains_any(word, keywords, ignore_case=True)).select(
        F.explode(find_keywords(word, keywords)).alias("keyword"), "word", "n"
    )


def sum_keyword_counts(
    word_counts: DataFrame, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Return the number of variants and total occurrences of each keyword."""
    return (
        find_keyword_variants(word_counts, keywords)
        .groupBy("keyword")
        .agg(F.count("*").alias("n_variants"), F.sum("n").alias("n"))
    )


def count_first_matches(
    lines: DataFrame, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Count keywords in one pass, attributing each token to its first match in ``keywords``."""
    return (
        tokenize(filter_keyword_lines(lines, keywords))
        .select(find_first_keyword(F.col("word"), keywords).alias("keyword"))
        .dropna()
        .groupBy("keyword")
        .agg(F.count("*").alias("n"))
    )


def count_first_matches_per_file(
    lines: DataFrame, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Count tokens and first matches per ``file_name``, with each keyword's first ``line_no``."""
    line = F.col("line")
    candidate_tokens = F.when(
        contains_any(line, keywords, ignore_case=True), tokens(line)
    )
    tagged_tokens = (
        lines.withColumn("n_tokens", F.size(tokens(line)))
        .select(
            "file_name", "line_no", "n_tokens", F.posexplode_outer(candidate_tokens)
        )
        .withColumn("keyword", find_first_keyword(F.col("col"), keywords))
    )
    is_first_in_line = F.coalesce("pos", F.lit(0)) == 0
    match_conditions = {keyword: F.col("keyword") == keyword for keyword in keywords}
    return tagged_tokens.groupBy("file_name").agg(
        F.sum(F.when(is_first_in_line, F.col("n_tokens"))).alias("n_tokens"),
        *(
            F.count_if(is_match).alias(f"n_{keyword}")
            for keyword, is_match in match_conditions.items()
        ),
        *(
            F.min(F.when(is_match, F.col("line_no"))).alias(f"first_{keyword}_line")
            for keyword, is_match in match_conditions.items()
        ),
    )


def group_variants(word_counts: DataFrame) -> DataFrame:
    """Merge the counts of words that differ only in ASCII case and surrounding punctuation."""
    return (
        evaluate_once(word_counts, base=normalize_word(F.col("word")))
        .filter(F.col("base") != "")
        .groupBy("base")
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("n_variants"),
            F.min(F.struct(-F.col("n"), "word"))["word"].alias("top_variant"),
        )
    )


def estimate_vocabulary(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Return the exact ``n_tokens`` and approximate distinct count ``est_words`` per group."""
    sketch = F.hll_sketch_agg("word", VOCABULARY_SKETCH_BITS)
    return (
        lines.select(*group_cols, F.explode_outer(tokens(F.col("line"))).alias("word"))
        .groupBy(*group_cols)
        .agg(
            F.count("word").alias("n_tokens"),
            F.hll_sketch_estimate(sketch).alias("est_words"),
        )
    )


def estimate_frequent_words(
    lines: DataFrame, min_share: float = 0.001, max_error: float = 0.0002
) -> DataFrame:
    """Find all words with a relative frequency of at least ``min_share`` using a fixed-size sketch.

    The error in ``est_n`` is at most ``max_error * n_tokens``, so the result may include words up
    to ``2 * max_error`` below ``min_share``. Per-task sketches are merged in two stages.
    """
    if not 0 < max_error < min_share / 2:
        raise ValueError("max_error must be positive and below half of min_share")
    # A frequent-items sketch that tracks m items has an error bound of 3.5 n / m.
    max_items_tracked = math.ceil(3.5 / max_error)
    max_results = min(max_items_tracked, math.ceil(1 / (min_share - 2 * max_error)))
    return (
        tokenize(
            lines.withColumn("merger", F.spark_partition_id() % SKETCH_MERGE_GROUPS),
            "merger",
        )
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {max_items_tracked}) AS sketch"),
            F.expr("count(*) AS n"),
        )
        # Group by a constant so that empty input yields no rows; Spark can't combine zero sketches.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.expr("sum(n) AS n"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {max_results}))", "n")
        .toDF("word", "est_n", "n_tokens")
        .filter(F.col("est_n") >= (min_share - max_error) * F.col("n_tokens"))
    )
