"""Shared test helpers for table I/O, DuckDB queries and row comparison."""

import inspect
import math
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from gleaner.sources.tables import SCHEMAS

# Disable AQE partition coalescing so that small shuffles span multiple partitions, as large ones do.
MANY_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def data_dir(scale: str) -> str:
    """Return the directory of generated tables for the given scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(seconds: float) -> datetime:
    """Convert epoch seconds to a UTC datetime."""
    return datetime.fromtimestamp(seconds, UTC)


def add_rows(base_dir: Path, table: str, rows: Iterable[dict]) -> None:
    """Append rows to a table in ``base_dir`` as a new Parquet file. Missing columns are null."""
    fields = (field.split() for field in SCHEMAS[table].split(","))
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in fields})
    table_dir = base_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), part_file)


def read_stored_rows(base_dir: str | Path, table: str) -> list[dict]:
    """Read a table's rows with PyArrow, bypassing Spark."""
    return pq.read_table(f"{base_dir}/{table}.parquet").to_pylist()


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of a text output directory in part-file order."""
    text = b"".join(
        part.read_bytes() for part in sorted(output_dir.glob("part-*"))
    ).decode()
    return text.split("\n")[:-1]


def connect_duckdb(base_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``base_dir``."""
    connection = duckdb.connect()
    for path in Path(base_dir).glob("*.parquet"):
        file_glob = f"{path}/*.parquet" if path.is_dir() else str(path)
        connection.read_parquet(file_glob).to_view(path.stem)
    return connection


def arrow_rows(table: pa.Table) -> list[tuple]:
    """Return an Arrow table's rows as tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    return sorted(arrow_rows(df.toArrow()), key=_sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_same_value, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, base_dir: str | Path) -> None:
    """Assert that column names, types and rows match DuckDB's result on the same tables."""
    actual = df.toArrow()
    expected = connect_duckdb(base_dir).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(arrow_rows(actual), arrow_rows(expected))


def parametrize_queries_with_sql(
    sql_module: ModuleType, *modules: ModuleType
) -> Callable:
    """Parametrize a test over each ``query`` in ``modules`` and its same-named SQL ``statement``."""
    cases = [
        pytest.param(function, getattr(sql_module, name.upper()), id=name)
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and hasattr(sql_module, name.upper())
    ]
    return pytest.mark.parametrize(("query", "statement"), cases)


def executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffled_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle bytes its tasks write."""
    spark_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_write() -> int:
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_write()
    action()
    return get_total_shuffle_write() - bytes_before


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def _sort_key(row: tuple) -> list:
    return [(value is not None, value if value is not None else 0) for value in row]


def _same_value(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return left == right
