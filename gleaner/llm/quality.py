"""Scores document quality using co-training (Blum and Mitchell, COLT 1998).

One classifier uses content features and another uses page features; see ``quality_views``. Both are
first trained on a bounded sample of the labelled documents. In each round, each classifier scores
all unlabelled documents and adds its most confident predictions to the other's training set as
pseudo-labels. Both are then calibrated on held-out labels and blended by a final logistic model.

Null, empty or blank text scores 0. Null metadata is treated as its own category. If there are no
labels, all other documents score 0.5 and are kept. Rows with null or duplicate ids are scored
individually. Other columns are ignored, and empty input returns an empty result. See
``linear.sample_labelled_docs`` for label edge cases.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.llm.batches import Batches
from gleaner.llm.linear import Logistic, sample_labelled_docs, sigmoid
from gleaner.llm.quality_views import (
    NUMERIC_FEATURE_COUNTS,
    extract_features,
    to_feature_matrix,
)
from gleaner.storage import materialize_as_table

SAMPLE_ROWS = 12_000
COTRAINING_ROUNDS = 3
PSEUDO_LABELS = 400
MIN_CONFIDENCE = 0.9

_STUDENT_VIEW = {"content": "page", "page": "content"}
_HOLDOUT_MODULUS = 4
_QUANTILES = (
    0.01,
    0.02,
    0.04,
    0.07,
    0.12,
    0.25,
    0.5,
    0.75,
    0.88,
    0.93,
    0.96,
    0.98,
    0.99,
)
_REG_PARAM = 1.0


class Examples(NamedTuple):
    """Training examples for one feature view."""

    features: np.ndarray
    targets: np.ndarray
    text_hashes: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, view: str) -> "Examples":
        return cls(
            to_feature_matrix(batch, view),
            batch["target"].to_numpy(),
            batch["text_hash"].to_numpy(),
        )

    def plus(self, other: "Examples") -> "Examples":
        return self._make(map(np.concatenate, zip(self, other)))


class ViewModel(NamedTuple):
    """Logistic regression on a view's hashed features and quantile-thresholded numeric features."""

    steps: np.ndarray
    model: Logistic

    @classmethod
    def fit(cls, examples: Examples, view: str) -> "ViewModel":
        numeric_features = examples.features[:, : NUMERIC_FEATURE_COUNTS[view]]
        thresholds = (
            np.quantile(numeric_features, _QUANTILES, axis=0)
            if len(numeric_features)
            else numeric_features
        )
        features = _add_threshold_features(examples.features, thresholds)
        return cls(thresholds, Logistic.fit(features, examples.targets, _REG_PARAM))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return self.model.log_odds(_add_threshold_features(features, self.steps))

    def calibrated(self, holdout: Examples) -> "ViewModel":
        """Return a copy calibrated on held-out labels using Platt scaling (Platt, 1999)."""
        raw_log_odds = self.log_odds(holdout.features)[:, None]
        (scale,), shift = Logistic.fit(raw_log_odds, holdout.targets, _REG_PARAM)
        weights, intercept = self.model
        return ViewModel(
            self.steps, Logistic(scale * weights, scale * intercept + shift)
        )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = ("source", "lang"),
    sample_rows: int = SAMPLE_ROWS,
    exchanges: int = COTRAINING_ROUNDS,
    pseudo_labels: int = PSEUDO_LABELS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return ``doc_id``, ``p_content``, ``p_page``, blended ``quality`` and ``kept`` per document.

    ``labels`` has ``doc_id`` and a 0/1 ``quality``; at most ``sample_rows`` of them are used for
    fitting. ``metadata`` names columns of ``docs``. ``exchanges`` is the number of co-training
    rounds. In each round, a view pseudo-labels at most ``pseudo_labels`` documents, each with a
    predicted probability of at least ``min_confidence``.
    """
    features_df = materialize_as_table(extract_features(docs, metadata))
    non_blank_df = features_df.filter("has_words")
    sample = sample_labelled_docs(non_blank_df, labels, ["quality"], sample_rows)
    sample = _collect_as_batch(
        sample.select(
            "key.text_hash", *_STUDENT_VIEW, F.get("targets", 0).alias("target")
        )
    )
    is_holdout = sample["text_hash"].to_numpy() % _HOLDOUT_MODULUS == 0
    examples = {
        view: Examples.of(sample.filter(~is_holdout), view) for view in _STUDENT_VIEW
    }
    models = {view: ViewModel.fit(examples[view], view) for view in _STUDENT_VIEW}

    labelled_ids = labels.filter(F.col("quality").isNotNull()).select("doc_id")
    unlabelled_df = non_blank_df.join(
        labelled_ids, F.col("key.doc_id") == F.col("doc_id"), "left_anti"
    )
    unlabelled_df = materialize_as_table(
        unlabelled_df.select("key.text_hash", *_STUDENT_VIEW)
    )
    # Match the sample's class balance so that pseudo-labels don't shift the prior.
    n_positive = round(
        pseudo_labels * (sample["target"].to_numpy().sum() + 1) / (len(sample) + 2)
    )
    for _ in range(exchanges):
        pseudo_labelled = _select_pseudo_labels(
            unlabelled_df,
            models,
            examples,
            (pseudo_labels - n_positive, n_positive),
            min_confidence,
        )
        for teacher, student in _STUDENT_VIEW.items():
            teacher_batch = pseudo_labelled.filter(
                pseudo_labelled["teacher"].to_numpy(zero_copy_only=False) == teacher
            )
            examples[student] = examples[student].plus(
                Examples.of(teacher_batch, student)
            )
            models[student] = ViewModel.fit(examples[student], student)

    holdout = sample.filter(is_holdout)
    models = {
        view: model.calibrated(Examples.of(holdout, view))
        for view, model in models.items()
    }
    blend_model = Logistic.fit(
        _predict_log_odds(holdout, models), holdout["target"].to_numpy(), _REG_PARAM
    )

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            view_log_odds = _predict_log_odds(batch, models)
            scores = sigmoid(
                np.vstack([view_log_odds.T, blend_model.log_odds(view_log_odds)])
            )
            scores *= batch["has_words"].to_numpy(zero_copy_only=False)
            names = ["doc_id", "p_content", "p_page", "quality"]
            yield pa.record_batch([batch["key"].field("doc_id"), *scores], names)

    schema = "doc_id long, p_content double, p_page double, quality double"
    return features_df.mapInArrow(score_batches, schema).withColumn(
        "kept", F.col("quality") >= 0.5
    )


def _select_pseudo_labels(
    unlabelled_df: DataFrame,
    models: Mapping[str, ViewModel],
    examples: Mapping[str, Examples],
    quotas: tuple[int, int],
    min_confidence: float,
) -> pa.RecordBatch:
    """Select high-confidence texts for each ``teacher`` and ``target``, up to the class quota.

    Texts already in the student's training set are excluded. The rest are hashed into as many
    buckets as the quota, and the most confident text in each bucket is selected.
    """
    seen_hashes = {
        teacher: examples[student].text_hashes
        for teacher, student in _STUDENT_VIEW.items()
    }

    def select_candidates(batches: Batches) -> Batches:
        for batch in batches:
            hashes = batch["text_hash"].to_numpy()
            for teacher, log_odds in zip(models, _predict_log_odds(batch, models).T):
                is_new = ~np.isin(hashes, seen_hashes[teacher])
                for target in np.flatnonzero(quotas):
                    margin = log_odds if target else -log_odds
                    confident_idx = np.flatnonzero(
                        is_new & (sigmoid(margin) >= min_confidence)
                    )
                    confident_idx = confident_idx[np.argsort(-margin[confident_idx])]
                    buckets, best_idx = np.unique(
                        hashes[confident_idx] % quotas[target], return_index=True
                    )
                    yield (
                        batch.take(confident_idx[best_idx])
                        .append_column("teacher", pa.repeat(teacher, len(buckets)))
                        .append_column("target", pa.repeat(float(target), len(buckets)))
                        .append_column("pool", pa.array(buckets))
                        .append_column(
                            "margin", pa.array(margin[confident_idx[best_idx]])
                        )
                    )

    schema = f"{unlabelled_df.schema.toDDL()}, teacher string, target double, pool long, margin double"
    return _collect_as_batch(
        unlabelled_df.mapInArrow(select_candidates, schema)
        .groupBy("teacher", "target", "pool")
        .agg(F.max(F.struct("margin", *unlabelled_df.columns)).alias("surest"))
        .select("teacher", "target", "surest.*")
    )


def _predict_log_odds(
    batch: pa.RecordBatch, models: Mapping[str, ViewModel]
) -> np.ndarray:
    return np.column_stack(
        [m.log_odds(to_feature_matrix(batch, view)) for view, m in models.items()]
    )


def _add_threshold_features(features: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    numeric, hashed = np.split(features, [thresholds.shape[1]], axis=1)
    return np.column_stack(
        [hashed, *(numeric > threshold for threshold in thresholds)]
    ).astype(np.float64)


def _collect_as_batch(bounded_df: DataFrame) -> pa.RecordBatch:
    table = bounded_df.toArrow().sort_by("text_hash")
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )
