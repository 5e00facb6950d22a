"""Test tokenization against the tokenizer itself, and packing against best-fit decreasing."""

import random
import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from gleaner.llm import queries
from gleaner.llm.packing import assemble_sequences, pack_sequences
from gleaner.llm.tokenizing import tokenize_documents
from tests.llm.corpora import EDGE_CASE_DOCS, make_docs_df
from tests.support import (
    assert_same_rows,
    data_dir,
    collect_sorted_rows,
    settings,
    read_stored_rows,
)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.resolve_tokenizer_path(queries.PACKING_VOCABULARY)


def expected_pieces(docs, tokenizer_path, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), max_length)):
            chunk = token_ids[start : start + max_length]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def count_sequences(placements, capacity):
    """Return the number of sequences used by the (sequence_id, offset, length) placements.

    Assert that sequence IDs are consecutive from 0 and that each sequence is filled
    contiguously without exceeding ``capacity``.
    """
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_bin = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(best_bin) if best_bin < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


@pytest.mark.parametrize("by_word", [False, True])
def test_chunk_token_ids_match_tokenizer(spark, vocabulary, by_word):
    rng = random.Random(0)
    fragments = [
        *" \n\x0b\x1c\x85\xa0eΣ'!1",
        "\N{COMBINING ACUTE ACCENT}",
        "s",
        "<|endoftext|>",
        "to",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    docs = [*enumerate([*texts, "a " * 31, "a " * 32]), *EDGE_CASE_DOCS]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        actual = collect_sorted_rows(
            tokenize_documents(make_docs_df(spark, docs), vocabulary, 1, 32, by_word)
        )
    assert_same_rows(actual, expected_pieces(docs, vocabulary, 32))


@pytest.mark.parametrize(
    "lengths",
    [
        [1] * 1000,
        [35] * 41 + [100] * 3,
        random.Random(0).choices(range(1, 101), k=2000),
    ],
    ids=["tiny", "ties", "uniform"],
)
def test_packing_efficiency_matches_best_fit_decreasing(spark, lengths):
    chunks_df = spark.createDataFrame(
        [(n,) for n in [*lengths, None, 0]], "length long"
    )
    packed_df = pack_sequences(
        chunks_df.selectExpr("*", "'x' AS size", "'y' AS row", "'z' AS offset"), 100
    )
    assert packed_df.columns == ["length", "size", "row", "sequence_id", "offset"]
    null_length_row, zero_length_row, *placements = collect_sorted_rows(
        packed_df.select("sequence_id", "offset", "length")
    )
    assert (null_length_row, zero_length_row) == ((None, None, None), (None, None, 0))
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert count_sequences(placements, 100) <= 1.005 * best_fit_decreasing(lengths, 100)


def test_rejects_chunk_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="longer than the capacity"):
        pack_sequences(spark.createDataFrame([(101,)], "length long"), 100)


def test_assembles_chunks_in_offset_order(spark):
    rows = [
        (7, 1, 10, 1, b"\xff\0\0\0"),
        (7, 0, None, 1, b"\x80\1\0\0"),
        (None, None, 3, 0, b""),
    ]
    packed_df = spark.createDataFrame(
        rows, ["sequence_id", "offset", "doc_id", "length", "ids"]
    )
    assert collect_sorted_rows(assemble_sequences(packed_df)) == [
        (7, b"\x80\1\0\0\xff\0\0\0", [None, 10], [1, 1])
    ]


def test_empty_input(spark):
    assert queries.build_sequence_layout(make_docs_df(spark, [])).collect() == []


def test_packing_report_on_generated_data(spark, vocabulary):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(data_dir("sf0.01"), "documents")
    ]
    expected = [
        (*row[:4], zlib.crc32(row[4]))
        for row in expected_pieces(docs, vocabulary, 4096)
    ]
    actual = collect_sorted_rows(queries.packed_documents(spark, data_dir("sf0.01")))
    assert_same_rows([row[:5] for row in actual], expected)
    n_sequences = count_sequences([(*row[5:], row[3]) for row in actual], 4096)
    assert n_sequences <= 1.005 * best_fit_decreasing([row[3] for row in actual], 4096)
