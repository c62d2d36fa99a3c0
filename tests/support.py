"""Helpers to build input tables and to compare results."""

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from manyfit.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


@contextmanager
def computed_ahead(compute: Callable, calls: Iterable[tuple]) -> Iterator[Callable]:
    """Yield a memoized `compute`, precomputing the result for each argument tuple in `calls` in the background.

    Query planning dominates the runtime on small tables, so running plans concurrently speeds up the suite.
    """
    with ThreadPoolExecutor(5) as pool:
        futures = {args: pool.submit(compute, *args) for args in calls}

        @cache
        def get_result(*args):
            return compute(*args) if futures[args].cancel() else futures[args].result()

        yield get_result
        pool.shutdown(cancel_futures=True)


def arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    def describe_schema(table: pa.Table) -> list[tuple]:
        return [
            (field.name, field.type.id, getattr(field.type, "value_type", None))
            for field in table.schema
        ]

    assert describe_schema(actual) == describe_schema(expected)
    assert_same_rows(as_tuples(actual), as_tuples(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows are equal, ignoring order and float rounding. Rows are paired by string and integer values."""

    def sort_key(row: tuple) -> str:
        return repr([value for value in row if isinstance(value, (str, int))])

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def _is_close(got, wanted) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=5e-7)
    return got == wanted


def pairwise_auc(labels, scores) -> float:
    """Compute AUC by brute force over all positive-negative pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels == 1, None] - scores[labels == 0]
    return float((np.sign(margins).mean() + 1) / 2) if margins.size else math.nan


def mean_auc(df: pd.DataFrame, score_col: str) -> float:
    return float(
        np.nanmean(
            [
                pairwise_auc(group["label"], group[score_col])
                for _, group in df.groupby("dataset")
            ]
        )
    )
