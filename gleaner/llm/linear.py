"""Shared classifier utilities: bounded sampling of labelled documents and logistic regression."""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleaner.storage import materialize_as_table

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7


class SparseMatrix(NamedTuple):
    """A sparse matrix in COO format, with the subset of NumPy's interface needed for fitting."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transpose(self) -> "SparseMatrix":
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def beside(self, dense: np.ndarray) -> "SparseMatrix":
        """Return a new matrix with the columns of ``dense`` appended."""
        rows, columns = np.indices(dense.shape).reshape(2, -1)
        return SparseMatrix(
            np.concatenate([self.rows, rows]),
            np.concatenate([self.columns, self.shape[1] + columns]),
            np.concatenate([self.values, dense.ravel()]),
            (self.shape[0], self.shape[1] + dense.shape[1]),
        )


class Logistic(NamedTuple):
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, features: np.ndarray | SparseMatrix, targets: np.ndarray, penalty: float
    ) -> "Logistic":
        """Minimise the summed log loss plus ``penalty / 2`` times the weights' squared L2 norm.

        Rows with a NaN target are ignored. If no rows remain, every predicted probability is 0.5.
        """
        is_labelled = ~np.isnan(targets)
        transposed = features.transpose()
        # Weak regularization keeps the intercept finite when all targets are equal.
        l2_penalties = np.append(np.full(features.shape[1], penalty), 0.01)

        def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_odds = features @ params[:-1] + params[-1]
            residuals = np.where(is_labelled, sigmoid(log_odds) - targets, 0)
            loss = (np.logaddexp(0, log_odds) - targets * log_odds)[is_labelled].sum()
            gradient = np.append(transposed @ residuals, residuals.sum())
            return loss + l2_penalties @ params**2 / 2, gradient + l2_penalties * params

        fitted_params = _minimize_lbfgs(
            compute_loss_and_gradient, np.zeros(len(l2_penalties))
        )
        return cls(fitted_params[:-1], float(fitted_params[-1]))

    def log_odds(self, features: np.ndarray | SparseMatrix) -> np.ndarray:
        return features @ self.weights + self.intercept


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_names: Sequence[str],
    max_rows: int,
    max_text_bytes: int | None = None,
) -> DataFrame:
    """Sample ``docs``, deduplicated by ``key``, adding ``targets`` with each label as 0, 1 or NaN.

    Rows are sampled in hash order until ``max_rows`` or ``max_text_bytes`` is reached. If a
    document has several rows in ``labels``, a label is positive if it is positive in any of them.
    Null labels and labels for unknown documents are ignored.
    """
    columns = [f"`{name}`" for name in label_names]
    targets = (
        F.max(F.col(column).cast("double") > 0).cast("double") for column in columns
    )
    targets = F.array(*(F.coalesce(target, F.lit(np.nan)) for target in targets))
    labels = (
        labels.dropna("all", subset=columns)
        .groupBy("doc_id")
        .agg(targets.alias("targets"))
    )
    n_bytes, byte_budget = (
        (F.octet_length("text"), max_text_bytes) if max_text_bytes else (F.lit(0), 0)
    )
    sample = (
        docs.select("key.doc_id", "key", n_bytes.alias("n_bytes"))
        .distinct()
        .filter(F.col("n_bytes") <= byte_budget)
        .join(labels, "doc_id")
        .orderBy(F.xxhash64("key"))
        .limit(max_rows)
        .withColumn("so_far", F.sum("n_bytes").over(Window.orderBy(F.xxhash64("key"))))
        .filter(F.col("so_far") <= byte_budget)
    )
    sample = materialize_as_table(sample.select("key", "targets"))
    return docs.join(F.broadcast(sample), "key").dropDuplicates(["key"])


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with backtracking line search."""
    (loss, gradient), history = objective(params), deque(maxlen=10)
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            step *= param_delta @ grad_delta / (grad_delta @ grad_delta)
        for param_delta, grad_delta in history:
            step = (
                step
                + (alphas.pop() - grad_delta @ step / (param_delta @ grad_delta))
                * param_delta
            )

        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        if loss - trial[0] <= _TOLERANCE * max(loss, 1):
            break
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params
