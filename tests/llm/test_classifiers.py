"""Test the toxicity and quality classifiers, including their accuracy on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gleaner.llm import quality, toxicity
from gleaner.llm.corpus import with_doc_key, read_corpus_table
from gleaner.llm.linear import Logistic, sample_labelled_docs, sigmoid
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_docs_df,
    collect_ids_and_texts,
    random_text,
)
from tests.support import assert_same_rows, data_dir, collect_sorted_rows

# Synthetic documents. Every fourth one contains uppercase insults.
DOCS = [
    (i, random_text(i, 40) + ("." if i % 4 else " YOU IDIOT!\nSCUM!" * 3))
    for i in range(240)
]
EDGE_CASE_LABELS = [(None, 1), (1, None), (4, 0), (-1, 0), (-4, 0), (999, 1)]
LABELS = [*((i, int(i % 4 == 0)) for i in range(120)), *EDGE_CASE_LABELS]


def make_labels_df(spark, rows):
    labels = spark.createDataFrame(rows, "doc_id long, toxic int")
    return labels.selectExpr(
        "*", "1 - toxic AS quality", "'x' AS text", "'y' AS insult"
    )


@pytest.fixture(scope="module")
def generated(spark):
    """Return the generated documents, their training labels and their held-out labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir("sf0.1"), n) for n in ("documents", "labels")
    )
    is_held_out = F.pmod(F.hash("doc_id"), F.lit(4)) == 0
    return (
        docs,
        labels.filter(~is_held_out),
        labels.filter(is_held_out).toDF("doc_id", "good", "bad"),
    )


def precision_and_recall(predictions_and_labels):
    predicted, actual = np.array(predictions_and_labels.collect(), bool).T
    return actual[predicted].mean(), predicted[actual].mean()


def test_logistic_fit_minimises_regularised_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(500, 4))
    targets = np.where(
        np.arange(500) < 400, rng.random(500) < sigmoid(features[:, 0] * 2), np.nan
    )
    model = Logistic.fit(features, targets, penalty=3.0)
    residuals = (sigmoid(model.log_odds(features)) - targets)[:400]
    assert np.abs(features[:400].T @ residuals + 3.0 * model.weights).max() < 0.1


def test_sample_respects_row_and_byte_limits(spark):
    docs = with_doc_key(make_docs_df(spark, DOCS * 2))
    labels = make_labels_df(spark, LABELS)
    assert sample_labelled_docs(docs, labels, ["toxic"], max_rows=50).count() == 50
    texts = sample_labelled_docs(
        docs, labels, ["toxic"], 50, max_text_bytes=3000
    ).select("text")
    assert 2500 < sum(len(row.text) for row in texts.collect()) <= 3000


def test_toxicity_on_held_out_labels(generated):
    docs, train_labels, test_labels = generated
    chain = toxicity.fit_chain(docs, train_labels)
    scores = toxicity.score_toxicity(docs, chain).join(test_labels, "doc_id")
    precision, recall = precision_and_recall(scores.select("toxic", "bad"))
    assert precision > 0.95 and recall > 0.9


def test_classifier_chain_trains_on_out_of_fold_probabilities(monkeypatch):
    texts = pa.array(["rude"] * 20 + ["only in fold zero"] * 20 + ["fine"] * 60)
    folds = np.r_[np.arange(20) % 2, np.zeros(20), np.arange(60) % 2]
    target = (np.arange(100) < 40) * 1.0
    original_fit = toxicity.Link.fit
    captured_probs = []

    def spy_fit(bags, upstream_probs, targets):
        captured_probs.append(upstream_probs.copy())
        return original_fit(bags, upstream_probs, targets)

    monkeypatch.setattr(toxicity.Link, "fit", spy_fit)
    chain = toxicity.Chain.fit(
        toxicity.Bags.of(texts), {"first": target, "last": target}, folds
    )
    assert ((chain.predict(texts) > 0.5) == target[:, None]).all()
    assert np.flatnonzero(captured_probs[-1][:, 0] > 0.9).tolist() == list(range(20))
    assert chain.links["last"].model.weights[-1] > 0


def test_drops_toxic_documents_and_keeps_edge_cases(spark):
    docs = make_docs_df(spark, DOCS + EDGE_CASE_DOCS)
    chain = toxicity.fit_chain(docs, make_labels_df(spark, LABELS))
    clean_docs = [doc for doc in DOCS if doc[0] % 4] + EDGE_CASE_DOCS
    assert_same_rows(
        collect_ids_and_texts(toxicity.drop_toxic(docs, chain)), clean_docs
    )
    scores = toxicity.score_toxicity(docs, chain).collect()
    assert len(scores) == len(DOCS + EDGE_CASE_DOCS) and not any(
        row.p_threat for row in scores
    )
    assert [row.p_toxic for row in scores if row.doc_id in (-1, -2, -3)] == [0, 0, 0]


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_DOCS], ids=["no documents", "no labels"]
)
def test_handles_empty_training_set(spark, rows):
    docs = make_docs_df(spark, rows)
    labels = make_labels_df(spark, [])
    chain = toxicity.fit_chain(docs, labels, ["quality", "toxic"], category_words={})
    assert collect_sorted_rows(
        toxicity.score_toxicity(docs, chain).select("toxic")
    ) == [(False,)] * len(rows)
    scores = quality.score_quality(docs, labels, metadata=[]).select(
        "doc_id", "quality"
    )
    assert_same_rows(
        collect_sorted_rows(scores),
        [(i, 0.5 * bool((text or "").split())) for i, text in rows],
    )


def test_quality_on_held_out_labels(generated):
    docs, train_labels, test_labels = generated
    scores = quality.score_quality(docs, train_labels).join(test_labels, "doc_id")
    precision, recall = precision_and_recall(scores.selectExpr("NOT kept", "good = 0"))
    assert precision > 0.9 and recall > 0.9
    *means, positive_rate = (
        scores.groupBy().avg("p_content", "p_page", "quality", "good").first()
    )
    assert means == pytest.approx([positive_rate] * 3, abs=0.03)


def test_co_training_adds_new_correct_pseudo_labels_to_each_view(spark, monkeypatch):
    original_fit = quality.ViewModel.fit
    train_sizes = {"content": [], "page": []}

    def spy_fit(examples, view):
        assert len(set(examples.text_hashes)) == len(examples.targets)
        train_sizes[view].append(len(examples.targets))
        return original_fit(examples, view)

    monkeypatch.setattr(quality.ViewModel, "fit", staticmethod(spy_fit))
    docs = make_docs_df(spark, DOCS + EDGE_CASE_DOCS).withColumn(
        "source", F.when(F.col("doc_id") > 9, "a")
    )
    scores = quality.score_quality(
        docs,
        make_labels_df(spark, LABELS),
        ["source", "odd.name"],
        exchanges=2,
        pseudo_labels=20,
    )
    assert all(np.diff(sizes).tolist() == [20, 20] for sizes in train_sizes.values())
    predictions = collect_sorted_rows(
        scores.filter("doc_id BETWEEN 120 AND 239").select("doc_id", "kept")
    )
    assert predictions == [(i, i % 4 > 0) for i in range(120, 240)]
    assert scores.count() == len(DOCS + EDGE_CASE_DOCS)
