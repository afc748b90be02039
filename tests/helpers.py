"""Test helpers for comparing DataFrames with rows or DuckDB results, and simulating crashes."""

from collections import Counter
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from slotlake.sources.schemas import SOURCE_TABLES
from slotlake.specs import load_expected_sql


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row) for row in selected_df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(source_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in SOURCE_TABLES:
            path = Path(source_dir) / f"{table.name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table.name} AS FROM '{files}'")
        return pa.table(connection.sql(query))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    actual_counts, expected_counts = (
        Counter(map(_normalize_value, table.to_pylist()))
        for table in (actual, expected)
    )
    assert (
        list(actual_counts - expected_counts)[:3]
        == list(expected_counts - actual_counts)[:3]
        == []
    )


def assert_matches_sql(df: DataFrame, source_dir: str, query_name: str) -> None:
    assert_same_rows(df.toArrow(), run_sql(source_dir, load_expected_sql(query_name)))


def run_concurrently(func: Callable, items: Iterable) -> dict[object, Future]:
    """Run small jobs in a thread pool for speed and return a completed future for each item."""
    with ThreadPoolExecutor(6) as pool:
        return {item: pool.submit(func, item) for item in items}


def get_selected_param_values(request, param_name: str) -> list:
    """Return a parameter's distinct values across the requesting module's selected tests."""
    tests = (item for item in request.session.items if item.module is request.module)
    param_sets = [test.callspec.params for test in tests if hasattr(test, "callspec")]
    return list(
        dict.fromkeys(
            params[param_name] for params in param_sets if param_name in params
        )
    )


def create_session(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def list_data_files(directory: str) -> list[Path]:
    """List Parquet files. Spark never reuses file names, so an unchanged list means no rewrites."""
    return sorted(path for path in Path(directory).rglob("*.parquet") if path.is_file())


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def simulate_crash_at(
    target_class: type, method_name: str, when: Callable[..., bool] = lambda *_: True
):
    """Patch the method to crash on calls matching ``when``, and assert that the block raises."""
    original = getattr(target_class, method_name)

    def maybe_crash(*args, **kwargs):
        if when(*args):
            raise SimulatedCrash("stopped on purpose")
        return original(*args, **kwargs)

    with patch.object(target_class, method_name, maybe_crash), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return value.timestamp()
    return f"{value:.10g}" if isinstance(value, float) else value
