"""Test token counts against a reference Viterbi implementation and SentencePiece."""

import random
import struct

import pytest
import sentencepiece

from gleaner.llm import queries
from gleaner.llm.__main__ import main
from gleaner.llm.token_counts import count_tokens, read_piece_scores
from tests.llm.corpora import EDGE_CASE_DOCS, make_docs_df
from tests.support import (
    assert_same_rows,
    data_dir,
    collect_sorted_rows,
    read_stored_rows,
)


@pytest.fixture(scope="module")
def model_file():
    return queries.resolve_tokenizer_path(queries.COUNTING_VOCABULARY)


def viterbi_counts(docs, scores):
    """Count tokens with character-level Viterbi over each full text, without pre-tokenization or a trie."""
    unknown_score = min(scores.values()) - 10
    max_piece_length = max(map(len, scores))
    for doc_id, text in docs:
        normalized, best = f" {text}".replace("▁", " ") if text else "", [(0.0, 0)]
        for end in range(1, len(normalized) + 1):
            candidates = [
                (best[start][0] + scores[normalized[start:end]], best[start][1] + 1)
                for start in range(max(0, end - max_piece_length), end)
                if normalized[start:end] in scores
            ]
            candidates.append(
                (
                    best[-1][0] + unknown_score,
                    best[-1][1] + len(normalized[end - 1].encode()),
                )
            )
            best.append(max(candidates, key=lambda candidate: candidate[0]))
        yield doc_id, len((text or "").encode()), best[-1][1], best[-1][0]


def test_counts_with_ties_unknown_characters_and_long_words(spark):
    rng = random.Random(0)
    pieces = [
        "a",
        "b",
        " ",
        "aa",
        "ab",
        "aab",
        "bab",
        " a",
        "a b",
        "é",
        "éa",
        "aaaaa",
        "ca",
    ]
    scores = {piece: -float(rng.randint(1, 3)) for piece in pieces}
    texts = [
        "".join(rng.choices("aaabb cé😀▁è", k=rng.randrange(40))) for _ in range(500)
    ]
    docs = [*enumerate([*texts, "a" * 5000]), *EDGE_CASE_DOCS]
    counts_df = count_tokens(make_docs_df(spark, docs), scores)
    assert_same_rows(collect_sorted_rows(counts_df), viterbi_counts(docs, scores))


def unigram_model(scores):
    """Build a SentencePiece unigram model with byte fallback from a hand-encoded protobuf."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    pieces += [
        encode_piece(text.replace(" ", "▁"), score, 1) for text, score in scores.items()
    ]
    byte_fallback_spec = encode_field(2, b"\x98\x02\x01")
    preserve_whitespace_spec = encode_field(3, b"\x20\x00")
    proto = b"".join([*pieces, byte_fallback_spec, preserve_whitespace_spec])
    return sentencepiece.SentencePieceProcessor(model_proto=proto)


def test_counts_match_sentencepiece(spark, model_file):
    # Round the scores so that SentencePiece's single-precision sums are exact.
    scores = {
        piece: round(score * 16) / 16
        for piece, score in read_piece_scores(model_file).items()
    }
    model = unigram_model(scores)
    rows = read_stored_rows(data_dir("sf0.001"), "documents")
    lines = list(enumerate(line for row in rows for line in row["text"].split("\n")))
    counts_df = count_tokens(make_docs_df(spark, lines), scores).select(
        "doc_id", "n_tokens"
    )
    assert collect_sorted_rows(counts_df) == [
        (i, len(model.encode(line))) for i, line in lines
    ]


def test_empty_input(spark):
    assert count_tokens(make_docs_df(spark, []), {"a": -1.0}).collect() == []


def test_cli_writes_token_count_report(spark, model_file, tmp_path):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(data_dir("sf0.001"), "documents")
    ]
    main(["document_token_counts", data_dir("sf0.001"), str(tmp_path / "counts")])
    actual = collect_sorted_rows(spark.read.parquet(str(tmp_path / "counts")))
    assert_same_rows(actual, viterbi_counts(docs, read_piece_scores(model_file)))
