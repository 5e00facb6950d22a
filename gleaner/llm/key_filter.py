"""Join documents to results for a subset of them, prefiltering to avoid shuffling unmatched texts.

The result keys are inserted into a blocked Bloom filter (Putze, Sanders and Singler, 2007). The
filter is a table of at most ``max_words`` 64-bit words, so it can be broadcast regardless of the
number of keys. Only documents that pass the filter take part in the exact join. A saturated filter
has more false positives, which slows the join but never changes its result.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 2_000_000

# These settings give a false positive rate of about 1%.
_KEYS_PER_WORD = 5
_BITS_PER_KEY = 4


def bloom_filter_join(
    left: DataFrame,
    right: DataFrame,
    how: Literal["inner", "left", "left_anti"] = "inner",
    on: Sequence[str] = ("key",),
    max_words: int = MAX_WORDS,
    merge_copies: bool = False,
) -> DataFrame:
    """Compute ``left.join(right, on, how)``, prefiltering ``left`` with a Bloom filter.

    The join keys must have the same types on both sides. Both inputs are read more than once, so
    they should be materialized. With ``merge_copies``, an inner join also deduplicates ``left`` by
    join key, without an extra shuffle.
    """
    if merge_copies and how != "inner":
        raise ValueError("Only an inner join can merge copies")
    keys = right.select(*on)
    candidates, unmatched = split_by_bloom_filter(
        left, keys.distinct() if merge_copies else keys, max_words
    )
    if merge_copies:
        candidates = candidates.dropDuplicates(list(on))
    joined = candidates.join(right, list(on), how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, max_words: int = MAX_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches on the columns of ``keys``."""
    n_words = max(1, min(max_words, math.ceil(keys.count() / _KEYS_PER_WORD)))
    key_hash = F.xxhash64(*keys.columns)
    # No masking is needed: shiftleft uses only the low six bits of the shift amount.
    bit_positions = (
        F.shiftrightunsigned(key_hash, 58 - 6 * i).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    word_index = F.pmod(key_hash, F.lit(n_words))
    mask = reduce(Column.bitwiseOR, bits)

    bloom_filter = keys.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(mask).alias("filter_bits")
    )
    probed = df.join(
        F.broadcast(bloom_filter), word_index == F.col("filter_word"), "left"
    )
    might_match = F.col("filter_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(might_match).drop(*bloom_filter.columns), probed.filter(
        ~might_match
    ).drop(*bloom_filter.columns)
