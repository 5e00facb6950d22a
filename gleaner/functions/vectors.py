"""Double-precision vector arithmetic on numeric arrays."""

import json
import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str, right: str) -> Column:
    """Return the dot product of two array columns, or null if either is null."""
    products = f"zip_with({left}, {right}, (a, b) -> double(a) * b)"
    return F.expr(f"aggregate({products}, 0D, (total, product) -> total + product)")


def norm(vector: str) -> Column:
    """Return the L2 norm of an array column."""
    return F.sqrt(dot(vector, vector))


def divided(vector: str, divisor: str) -> Column:
    """Divide an array column by a scalar column, returning zeros if the divisor is 0."""
    return F.expr(
        f"transform({vector}, a -> coalesce(try_divide(double(a), {divisor}), 0D))"
    )


def array_literal(values: Iterable[int]) -> Column:
    """Build an array literal, avoiding the per-element expression and JVM call of ``F.lit``."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length Arrow lists to matrix rows. Runs on executors."""
    return pc.list_flatten(vectors).to_numpy().astype(float).reshape(len(vectors), -1)


def to_list_array(rows: np.ndarray) -> pa.Array:
    """Flatten each row of a NumPy array into an Arrow list. Runs on executors."""
    width = math.prod(rows.shape[1:])
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1) * width, rows.ravel())
