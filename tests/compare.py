"""Test helpers for comparing results, checking them against DuckDB and inspecting query plans."""

import contextlib
import io
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.tables import TABLE_SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    conn = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        # Read through Arrow, because DuckDB relies on Parquet statistics, which exclude NaN.
        if path.exists():
            conn.register(name, pq.read_table(path))
    return conn


def query(data_dir: str, sql: str) -> pd.DataFrame:
    return connect(data_dir).execute(sql).df()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    expected = connect(data_dir).execute(sql)
    assert result.columns == [column[0] for column in expected.description]
    assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, with a float tolerance and NaN equal to NaN."""
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected, strict=True):
        assert _close(left, right), f"{left} != {right}"


def assert_share(flags, expected_fraction: float, tolerance_factor: float) -> None:
    """Assert that the fraction of true flags matches ``expected_fraction`` within sampling error."""
    assert abs(np.mean(flags) - expected_fraction) <= tolerance_factor / math.sqrt(
        len(flags)
    )


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances by brute force."""
    return ((points[:, None, :] - other_points[None, :, :]) ** 2).sum(axis=2)


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value) -> str:
    if isinstance(value, tuple):
        return str([_sort_key(element) for element in value])
    return f"{round(value, 6) + 0.0:.6f}" if isinstance(value, float) else repr(value)


def _close(left, right) -> bool:
    if type(left) is not type(right):
        return False
    if isinstance(left, tuple):
        return len(left) == len(right) and all(map(_close, left, right))
    if isinstance(left, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
