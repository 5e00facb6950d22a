"""Test word- and byte-level substring deduplication against brute-force window counts."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gleaner.llm import queries, substring_dedup
from gleaner.llm.stretches import MATCH_SCHEMA, find_repeated_spans
from gleaner.llm.substring_dedup import remove_repeated_words
from gleaner.llm.suffix_dedup import TieredSuffixIndex, remove_repeated_bytes
from tests.llm.brute_force import repeated_flags, find_true_spans, sha256, split_words
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    replace_random_words,
    make_docs_df,
    random_text,
)
from tests.support import (
    assert_same_rows,
    data_dir,
    collect_sorted_rows,
    settings,
    read_stored_rows,
)

SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}


def make_repetitive_docs() -> list[tuple]:
    """Build near-duplicates, texts sharing a passage, periodic texts and small-alphabet texts."""
    rng = random.Random(0)
    original = random_text(1, 300)
    passage = random_text(2, 14)
    texts = [replace_random_words(original, seed, 6) for seed in range(25)]
    texts += [
        f"{random_text(seed, 20)} {passage}\n{random_text(-seed, 20, 4999)}"
        for seed in range(10, 70)
    ]
    texts += [random_text(seed, rng.randrange(80), 2) for seed in range(100, 130)]
    texts += [
        "".join(rng.choices("a\x00é", [30, 4, 1], k=rng.randrange(300)))
        for _ in range(30)
    ]
    texts += [
        "x" * 200_000,
        "lo hi " * 50 + "end",
        "z " * 12,
        "y " * 13,
        "k" * 60,
        "j" * 61,
    ]
    texts += [
        random_text(3, 40),
        random_text(3, 40).replace(" ", "\t\n"),
        f"{random_text(4, 15)} and {random_text(4, 15)}",
    ]
    return [*enumerate(texts), *EDGE_CASE_DOCS]


def expected_words(docs: list[tuple], window: int) -> list[tuple]:
    sequences = [split_words(text) for _, text in docs]
    return [
        (
            doc_id,
            len(words),
            find_true_spans(flags),
            b" ".join(w for w, repeated in zip(words, flags) if not repeated),
        )
        for (doc_id, _), words, flags in zip(
            docs, sequences, repeated_flags(sequences, window)
        )
    ]


def expected_bytes(docs: list[tuple], window: int) -> list[tuple]:
    sequences = [(text or "").encode() for _, text in docs]
    return [
        (
            doc_id,
            len(data),
            find_true_spans(flags),
            bytes(b for b, repeated in zip(data, flags) if not repeated),
        )
        for (doc_id, _), data, flags in zip(
            docs, sequences, repeated_flags(sequences, window)
        )
    ]


def as_tuples(df) -> list[tuple]:
    df = df.withColumn(df.columns[-1], F.col(df.columns[-1]).cast("binary"))
    return [
        (doc_id, length, list(map(tuple, spans)), bytes(deduped))
        for doc_id, length, spans, deduped in df.collect()
    ]


@pytest.mark.parametrize("crowd", [3, 1000])
def test_word_deduplication_matches_brute_force(spark, crowd):
    docs = make_repetitive_docs()
    result_df = remove_repeated_words(make_docs_df(spark, docs), window=12, crowd=crowd)
    assert_same_rows(as_tuples(result_df), expected_words(docs, 12))


@pytest.mark.parametrize("crowd", [3, 1000])
def test_byte_deduplication_matches_brute_force(spark, crowd):
    docs = make_repetitive_docs()
    with settings(spark, SMALL_BATCHES):
        result_df = remove_repeated_bytes(
            make_docs_df(spark, docs), window=60, crowd=crowd
        )
    assert_same_rows(as_tuples(result_df), expected_bytes(docs, 60))


@pytest.mark.parametrize("operator", [remove_repeated_words, remove_repeated_bytes])
def test_empty_input(spark, operator):
    assert operator(make_docs_df(spark, [])).collect() == []


def test_shared_passage_does_not_cause_anchor_skew(spark):
    docs = [
        (i, f"{random_text(i, 30)} {random_text(0, 20)} {random_text(1000 + i, 30)}")
        for i in range(1, 300)
    ]

    def skew_checking_matcher(segments_df, _):
        assert (
            segments_df.groupBy("anchor").count().agg(F.max("count")).first()[0] <= 10
        )
        return spark.createDataFrame([], MATCH_SCHEMA)

    find_repeated_spans(
        make_docs_df(spark, docs),
        substring_dedup.WORD_UNIT,
        12,
        skew_checking_matcher,
        crowd=10,
    )


def test_index_merges_into_power_of_two_levels_and_finds_matches():
    def make_batch(digest, text):
        fields = {"anchor": 0, "digest": digest, "pivot": 2, "text": text, "copies": 1}
        return pa.RecordBatch.from_pylist([fields])

    index = TieredSuffixIndex(window=6)
    for i in range(11):
        assert not any(map(len, index.add(make_batch(i, b"<-ab%02d>" % i))))
    assert {tier: len(level.suffix) for tier, level in index.levels.items()} == {
        0: 1,
        1: 2,
        3: 8,
    }
    matches = (
        pa.Table.from_batches(index.add(make_batch(99, b"[-ab03>")))
        .drop("anchor")
        .to_pylist()
    )
    assert sorted(tuple(match.values()) for match in matches) == [(3, 1, 7), (99, 1, 7)]


def test_repeated_bytes_report_on_generated_data(spark):
    input_dir = data_dir("sf0.01")
    docs = [
        (row["doc_id"], row["text"]) for row in read_stored_rows(input_dir, "documents")
    ]
    assert collect_sorted_rows(queries.repeated_byte_runs(spark, input_dir)) == [
        (
            doc_id,
            n_bytes,
            sum(end - start for start, end in spans),
            len(spans),
            sha256(deduped),
        )
        for doc_id, n_bytes, spans, deduped in sorted(expected_bytes(docs, 400))
    ]
