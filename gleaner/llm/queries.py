"""Runs each operator on a full table in a data directory and returns an easily compared report."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm import (
    decontamination,
    embedding_dedup,
    near_dedup,
    packing,
    quality,
    secret_scan,
    substring_dedup,
    suffix_dedup,
    token_counts,
    tokenizing,
    toxicity,
)
from gleaner.llm.corpus import read_corpus_table
from gleaner.llm.spans import total_length

COUNTING_VOCABULARY = "piece_bpe_32k.model"
PACKING_VOCABULARY = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's count of same-label links (cosine similarity >= 0.98) and its cluster."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return embedding_dedup.find_near_duplicate_vectors(vectors, within="label")


def repeated_word_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicated 35-word windows and hash the remaining words."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return substring_dedup.remove_repeated_words(docs).select(
        "doc_id",
        "n_words",
        total_length(F.col("spans")).alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def repeated_byte_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicated 400-byte substrings and hash the remaining bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return suffix_dedup.remove_repeated_bytes(docs).select(
        "doc_id",
        "n_bytes",
        total_length(F.col("spans")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster at Jaccard similarity >= 0.85 on three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_dedup.find_near_duplicates(docs, shingle_words=3, threshold=0.85)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strong finding counts by kind, those findings' hash, and all spans."""

    def format_findings(findings: Column) -> Column:
        entries = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(entries, ",")

    def count_findings(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")

    docs = read_corpus_table(spark, data_dir, "documents")
    return secret_scan.find_secrets(docs, with_labels=True).select(
        "doc_id",
        *(
            count_findings(kind).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        F.sha2(format_findings(F.filter("findings", lambda f: f["strong"])), 256).alias(
            "base_sha256"
        ),
        format_findings(F.col("findings")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in ten-word benchmark windows and hash the matched item ids."""
    contamination_df = decontamination.detect_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-view and blended co-training quality scores and ``kept`` flag."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.score_quality(docs, labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-category and overall toxicity probabilities and predicted label."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, train_toxicity_chain(spark, data_dir))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of every document chunk in packed sequences of at most 4096 tokens."""
    return build_sequence_layout(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using a unigram model with a 32,000-piece vocabulary."""
    scores = token_counts.read_piece_scores(
        resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    return token_counts.count_tokens(
        read_corpus_table(spark, data_dir, "documents"), scores
    )


def train_toxicity_chain(spark: SparkSession, data_dir: str) -> toxicity.Chain:
    """Train the toxicity classifier chain on the labelled documents in ``data_dir``."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.fit_chain(docs, labels)


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with a checksum."""
    vocab_path = resolve_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir)
    pieces = tokenizing.tokenize_documents(
        docs, vocab_path, END_ID, SEQUENCE_TOKENS, by_word=True
    )
    return packing.pack_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
