"""Shared test helpers for Spark session setup, test data paths and table comparison."""

from __future__ import annotations

import math
import os
import pkgutil
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import import_module
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import pricewright.queries
from pricewright.queries.sql import load_query_sql
from pricewright.session import build_session

Query = Callable[[SparkSession, str], DataFrame]


def start_session(scratch_dir: Path) -> SparkSession:
    spark = build_session(
        # Retry a failed task once to mimic cluster behavior.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "2g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_queries_by_name(names: Iterable[str]) -> list[Query]:
    """Return the built-in queries matching ``names``, skipping unknown names."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(
        pricewright.queries.__path__, "pricewright.queries."
    ):
        for name, member in vars(import_module(module_info.name)).items():
            if getattr(member, "__module__", None) == module_info.name:
                queries_by_name[name] = member
    return [queries_by_name[name] for name in names if name in queries_by_name]


@contextmanager
def running(
    spark: SparkSession, queries: Iterable[Query], folder: str
) -> Iterator[Callable[[Query], pa.Table]]:
    """Submit ``queries`` and yield a function that waits for a given query's result.

    The queries run concurrently because each one barely uses a single core.
    """
    with ThreadPoolExecutor(4) as pool:
        futures = {
            query: pool.submit(
                lambda query_fn: query_fn(spark, folder).toArrow(), query
            )
            for query in queries
        }
        yield lambda query: futures[query].result()
        pool.shutdown(cancel_futures=True)


def get_data_dir(name: str) -> str:
    """Return the path of the named dataset under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run DuckDB SQL with the Parquet tables in ``folder`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return connection.sql(statement).to_arrow_table()


def run_reference_sql(query_name: str, folder: str) -> pd.DataFrame:
    """Run a query's reference SQL and return the result as a pandas DataFrame."""
    return run_sql(load_query_sql(query_name), folder).to_pandas()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, in a sort order that tolerates small floating-point differences."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order.

    Doubles are compared to nine significant digits.
    """
    actual_rows = to_sorted_rows(actual)
    expected_rows = (
        sorted(expected, key=_sort_key)
        if isinstance(expected, list)
        else to_sorted_rows(expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]}"
    for left, right in zip(actual_rows, expected_rows):
        rows_match = left == right or all(
            _is_close(*pair) for pair in zip(left, right, strict=True)
        )
        assert rows_match, f"{left} instead of {right}"


def assert_rejects_quarantined(quarantine_df: DataFrame, folder: str) -> None:
    """Assert that invalid deliveries and records with extra fields in ``folder`` are quarantined."""
    expected = []
    for delivery in run_reference_sql("delivery_schema_check", folder).itertuples():
        reasons = (
            ["too_many_fields"] * delivery.n_long
            if delivery.status == "ok"
            else [delivery.status]
        )
        expected += [(delivery.delivery_id, reason) for reason in reasons]
    assert expected
    assert_same_rows(quarantine_df.select("delivery_id", "reason"), expected)


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_key(row: tuple) -> tuple[list[str], list[str]]:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.7g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
