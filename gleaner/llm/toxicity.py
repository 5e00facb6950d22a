"""Scores toxicity with a classifier chain (Read, Pfahringer, Holmes and Frank, 2009).

Each category has a logistic regression model over a document's words and the predicted
probabilities of the preceding categories. Training uses out-of-fold predictions for those
probabilities, so later links don't rely on them more than is justified on unseen text. The chain is
fitted on a bounded sample, and then scores full texts in one pass without a shuffle.

Null, empty or blank texts have probability 0 in every category, and the toxicity threshold is
inclusive. Rows with null or duplicate ids are scored separately. Other columns don't affect the
score. Empty input produces empty output. A category without positive examples is never predicted;
see ``linear.sample_labelled_docs`` for label edge cases.
"""

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.llm.batches import MEGABYTE, slice_batches_by_bytes
from gleaner.llm.corpus import with_doc_key
from gleaner.llm.linear import Logistic, sample_labelled_docs, sigmoid
from gleaner.llm.word_features import Bags, collect_examples
from gleaner.operators.layout import repartition_if_needed
from gleaner.storage import materialize_as_table

SAMPLE_ROWS = 20_000
SAMPLE_BYTES = 32 * MEGABYTE
FOLDS = 4
THRESHOLD = 0.3

# English keywords used to assign subcategories to texts already labelled toxic.
CATEGORY_WORDS = {
    "insult": ("clown", "dumb", "fool", "idiot", "jerk", "loser", "moron", "stupid"),
    "contempt": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("destroy", "hurt", "kill", "murder", "shoot", "stab"),
}

_REG_PARAM = 0.003


class Link(NamedTuple):
    """The binary classifier for one category in the chain."""

    words: np.ndarray
    scales: np.ndarray
    model: Logistic

    @classmethod
    def fit(cls, bags: Bags, previous_probs: np.ndarray, targets: np.ndarray) -> "Link":
        words, scales = bags.telling_words(targets)
        features = bags.matrix(words, scales).beside(previous_probs)
        if not (targets == 1).any():
            return cls(words, scales, Logistic(np.zeros(features.shape[1]), -np.inf))
        return cls(words, scales, Logistic.fit(features, targets, _REG_PARAM))

    def predict(self, bags: Bags, previous_probs: np.ndarray) -> np.ndarray:
        return sigmoid(
            self.model.log_odds(
                bags.matrix(self.words, self.scales).beside(previous_probs)
            )
        )


class Chain(NamedTuple):
    """Fitted links by category, in order. The last category determines whether a text is toxic."""

    links: dict[str, Link]

    @classmethod
    def fit(
        cls, bags: Bags, targets: Mapping[str, np.ndarray], fold_ids: np.ndarray
    ) -> "Chain":
        links = {}
        out_of_fold = np.zeros((bags.n_texts, len(targets)))
        for i, (category, target) in enumerate(targets.items()):
            previous_probs = out_of_fold[:, :i]
            links[category] = Link.fit(bags, previous_probs, target)
            if len(links) < len(targets):
                for held_out in (fold_ids == fold for fold in np.unique(fold_ids)):
                    link = Link.fit(
                        bags, previous_probs, np.where(held_out, np.nan, target)
                    )
                    out_of_fold[held_out, i] = link.predict(bags, previous_probs)[
                        held_out
                    ]
        return cls(links)

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per category."""
        batch_probs = []
        for batch in slice_batches_by_bytes(
            [pa.record_batch({"text": texts})], 2 * MEGABYTE
        ):
            bags = Bags.of(batch["text"])
            probs = np.zeros((bags.n_texts, len(self.links)))
            for i, link in enumerate(self.links.values()):
                probs[:, i] = link.predict(bags, probs[:, :i])
            batch_probs.append(
                probs * (np.bincount(bags.text, minlength=bags.n_texts) > 0)[:, None]
            )
        return np.concatenate(batch_probs)


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    category_words: Mapping[str, Sequence[str]] = CATEGORY_WORDS,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    folds: int = FOLDS,
) -> Chain:
    """Fit one link per 0/1 ``labels`` column in ``categories``. The last one determines toxicity.

    These are preceded by links for the subcategories in ``category_words``, which the labels don't
    distinguish. A toxic example is positive for each subcategory whose keywords it contains, and a
    non-toxic example is negative for all of them. Training uses at most ``sample_rows`` labelled
    documents and ``sample_bytes`` of text.
    """
    texts = with_doc_key(docs).select("key", "text")
    sample = sample_labelled_docs(texts, labels, categories, sample_rows, sample_bytes)
    patterns = (
        rf"(?i)\b(?:{'|'.join(map(re.escape, keywords))})\b"
        for keywords in category_words.values()
    )
    weak_labels = (
        F.element_at("targets", -1) * F.col("text").rlike(p).cast("int")
        for p in patterns
    )
    targets = F.concat(F.array(*weak_labels), "targets").alias("targets")
    # Assign duplicate texts to the same fold to prevent leakage between folds.
    fold = F.pmod("key.text_hash", F.lit(folds)).alias("fold")
    bags, rows = collect_examples(
        materialize_as_table(sample.select("text", targets, fold))
    )

    names = [*category_words, *categories]
    targets_by_category = (
        pc.list_flatten(rows["targets"]).to_numpy().reshape(-1, len(names)).T
    )
    return Chain.fit(
        bags, dict(zip(names, targets_by_category)), rows["fold"].to_numpy()
    )


def score_toxicity(
    docs: DataFrame, chain: Chain, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, a ``p_<category>`` probability per link, and ``toxic`` per document."""
    texts = repartition_if_needed(with_doc_key(docs).select("doc_id", "text"))
    probs = F.col("found")
    return texts.withColumn("found", _predict_probabilities(chain)).select(
        "doc_id",
        *(probs[i].alias(f"p_{category}") for i, category in enumerate(chain.links)),
        (F.element_at(probs, -1) >= threshold).alias("toxic"),
    )


def drop_toxic(
    docs: DataFrame, chain: Chain, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` whose probability in the last category is below ``threshold``."""
    return (
        with_doc_key(docs)
        .filter(F.element_at(_predict_probabilities(chain), -1) < threshold)
        .select("row.*")
    )


def _predict_probabilities(chain: Chain) -> Column:
    @F.arrow_udf("array<double>")
    def predict(texts: pa.Array) -> pa.Array:
        probs = chain.predict(texts)
        return pa.ListArray.from_arrays(
            np.arange(len(probs) + 1) * probs.shape[1], probs.ravel()
        )

    return predict("text")
