"""Bag-of-words features and G-test feature selection for binary text classification."""

from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.llm.batches import (
    MEGABYTE,
    Batches,
    bounds_to_run_ids,
    run_bounds,
    sum_runs,
    slice_batches_by_bytes,
    rebatch_by_key,
)
from gleaner.llm.linear import SparseMatrix
from gleaner.llm.words import hash_strings, split_words

_STEM_LENGTH = 5
_MAX_WORDS = 20_000
_MIN_G_STATISTIC = 10.83  # G-test critical value at p = 0.001.
_MIN_FREQUENCY_RATIO = 4
_BATCH_COUNTS = 10_000


class Bags(NamedTuple):
    """Sparse bag-of-words features with one entry per distinct word in each text.

    Each value is the square root of the word's relative frequency in the text. Words are
    lowercased and stripped of surrounding punctuation. Each word's prefix is added as a stem
    feature, which generalises to word forms not seen in training.
    """

    text: np.ndarray
    word: np.ndarray  # Index into ``vocabulary``.
    value: np.ndarray
    vocabulary: np.ndarray  # Sorted hashes.
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Bags":
        tokens = split_words(texts)
        normalized = pc.utf8_lower(pc.ascii_trim(tokens.vocabulary, punctuation))
        stems = pc.utf8_slice_codeunits(normalized, 0, _STEM_LENGTH)
        hashes = np.stack([hash_strings(normalized), ~hash_strings(stems)]).view(
            np.int64
        )
        vocabulary, indices = np.unique(hashes, return_inverse=True)
        entries = (
            bounds_to_run_ids(tokens.bounds) << 32
            | indices.reshape(hashes.shape)[:, tokens.codes]
        )
        entries = np.sort(entries, axis=None)
        runs = run_bounds(entries)
        text_ids, word_ids = np.divmod(entries[runs[:-1]], 1 << 32)
        values = np.sqrt(np.diff(runs) / np.diff(tokens.bounds)[text_ids])
        return cls(text_ids, word_ids, values, vocabulary, len(texts))

    def matrix(self, word_hashes: np.ndarray, scales: np.ndarray) -> SparseMatrix:
        """Build a sparse matrix with one scaled column per hash. ``word_hashes`` must be sorted."""
        selected = np.flatnonzero(
            np.isin(self.vocabulary, word_hashes, assume_unique=True)[self.word]
        )
        columns = np.searchsorted(word_hashes, self.vocabulary[self.word[selected]])
        values = self.value[selected] * scales[columns]
        return SparseMatrix(
            self.text[selected], columns, values, (self.n_texts, len(word_hashes))
        )

    def telling_words(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Select words that are significantly overrepresented in positive texts.

        Returns their hashes and log frequency ratios. Scaling features by the log ratio penalises
        the most discriminative words least (Wang and Manning, ACL 2012).
        """
        class_masks = (targets == 1, targets == 0)
        vocab_size = len(self.vocabulary)
        counts = np.array(
            [
                np.bincount(self.word[m[self.text]], minlength=vocab_size)
                for m in class_masks
            ]
        )
        totals = np.sum(class_masks, axis=1, keepdims=True)
        g_stats = _compute_g_statistic(counts, totals)
        selected = np.sort(np.argsort(-g_stats, kind="stable")[:_MAX_WORDS])
        selected = selected[g_stats[selected] >= _MIN_G_STATISTIC]
        positive_rate, negative_rate = (counts[:, selected] + 0.5) / (totals + 1)
        return self.vocabulary[selected], np.log(positive_rate / negative_rate)


def collect_examples(sample: DataFrame) -> tuple[Bags, pa.Table]:
    """Collect bag-of-words features and a table of ``targets`` and ``fold`` to the driver.

    ``sample`` must be bounded in size and have ``text``, ``targets`` and ``fold`` columns. Only
    words that are discriminative for some target, across all folds or with one held out, are
    included. These cover every feature a fit can use and are a small fraction of the text.
    """
    vocabulary = _select_vocabulary(sample)

    def vectorize(batches: Batches) -> Batches:
        for batch in slice_batches_by_bytes(batches, MEGABYTE):
            rows, columns, values, _ = Bags.of(batch["text"]).matrix(
                vocabulary, np.ones(len(vocabulary))
            )
            bounds = np.searchsorted(rows, np.arange(len(batch) + 1))
            yield (
                batch.select(["targets", "fold"])
                .append_column("words", pa.ListArray.from_arrays(bounds, columns))
                .append_column("values", pa.ListArray.from_arrays(bounds, values))
            )

    schema = "targets array<double>, fold long, words array<long>, values array<double>"
    examples = sample.mapInArrow(vectorize, schema).withColumn("order", F.xxhash64("*"))
    examples = examples.toArrow().sort_by("order")
    text_ids = pc.list_parent_indices(examples["words"]).to_numpy()
    word_ids, weights = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("words", "values")
    )
    return Bags(
        text_ids, word_ids, weights, vocabulary, len(examples)
    ), examples.select(["targets", "fold"])


def _select_vocabulary(sample: DataFrame) -> np.ndarray:
    # Group texts by fold and targets, since every fit treats texts in the same group identically.
    sample = sample.withColumn("kind", F.xxhash64("fold", "targets"))
    if not (
        group_counts := sorted(
            sample.groupBy("kind", "fold", "targets").count().collect()
        )
    ):
        return np.zeros(0, np.int64)
    groups, folds, targets, sizes = map(np.array, zip(*group_counts))
    fit_targets = np.vstack(
        [np.where(folds == held_out, np.nan, targets.T) for held_out in {None, *folds}]
    )

    def count_document_frequencies(batches: Batches) -> Batches:
        for batch in slice_batches_by_bytes(batches, MEGABYTE):
            bags = Bags.of(batch["text"])
            group_ids = np.searchsorted(groups, batch["kind"].to_numpy())
            keys, n = np.unique(
                bags.word * len(groups) + group_ids[bags.text], return_counts=True
            )
            word_ids, group_ids = np.divmod(keys, len(groups))
            yield pa.record_batch(
                {"word": bags.vocabulary[word_ids], "kind": group_ids, "n": n}
            )

    def select_words(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "word", _BATCH_COUNTS):
            word_hashes, group_ids, n = (column.to_numpy() for column in batch.columns)
            bounds, max_g_stats = run_bounds(word_hashes), 0
            for class_masks in np.stack([fit_targets == 1, fit_targets == 0], axis=1):
                counts = np.array(
                    [sum_runs(n * mask[group_ids], bounds) for mask in class_masks]
                )
                max_g_stats = np.maximum(
                    max_g_stats,
                    _compute_g_statistic(counts, class_masks @ sizes[:, None]),
                )
            yield pa.record_batch(
                {"word": word_hashes[bounds[:-1]][max_g_stats >= _MIN_G_STATISTIC]}
            )

    counts = sample.select("text", "kind").mapInArrow(
        count_document_frequencies, "word long, kind long, n long"
    )
    selected = (
        counts.repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(select_words, "word long")
    )
    return np.sort(selected.toArrow()["word"].to_numpy())


def _compute_g_statistic(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Compute each word's G statistic, or 0 unless it is far more frequent in positive texts."""
    overrepresented = (
        counts[0] * totals[1] > _MIN_FREQUENCY_RATIO * counts[1] * totals[0]
    )
    observed = np.array(
        [counts[:, overrepresented], totals - counts[:, overrepresented]]
    )
    expected = totals * observed.sum(axis=1, keepdims=True) / totals.sum()
    g_stats = np.zeros(len(overrepresented))
    g_stats[overrepresented] = 2 * (
        observed * np.log(np.maximum(observed, 1) / expected)
    ).sum((0, 1))
    return g_stats
