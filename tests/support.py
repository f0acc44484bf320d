"""Small helpers for building DataFrames and comparing results."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from covisit import queries
from covisit.session import create_small_df
from covisit.sources.versioned import VersionedTable
from tests.query_columns import COLUMNS
from tests.sample_site import arrow_table

# Reference SQL keyed by query name, for the queries that define it.
REFERENCE_SQL = {
    name: statement
    for name, query in queries.get_queries_by_name().items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


class SimulatedCrash(Exception):
    """Raised to simulate a job failing mid-write."""


@contextmanager
def crash_during_write(folder: str, after_writes: int = 0) -> Iterator[None]:
    """Inject a mid-write crash for a table whose path ends in `folder`, and assert that the wrapped job fails."""
    original_next_folder = VersionedTable._next_folder
    write_counter = count()

    def inject_partial_write(table: VersionedTable, kind: str, label: str) -> str:
        path = original_next_folder(table, kind, label)
        if table.root.endswith(folder) and next(write_counter) == after_writes:
            Path(path).mkdir(parents=True)
            Path(path, "part-0.parquet").write_text("a file that was cut off")
            raise SimulatedCrash(f"stopped in {folder}")
        return path

    with patch.object(
        VersionedTable, "_next_folder", inject_partial_write
    ), pytest.raises(Exception, match="stopped in"):
        yield


def make_file_backed_client(folder: Path) -> type:
    """Return a fake key-value client class that stores one file per key and can be serialized to executors."""
    folder.mkdir()

    class FileBackedClient:
        def mset(self, pairs: dict[str, str]) -> None:
            for key, value in pairs.items():
                (folder / key).write_text(value)

        def delete(self, *keys: str) -> None:
            for key in keys:
                (folder / key).unlink(missing_ok=True)

        def contents(self) -> dict[str, str]:
            return {file.name: file.read_text() for file in folder.iterdir()}

        def close(self) -> None:
            """Do nothing, as there is no connection to close."""

    return FileBackedClient


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, rows, schema)


def create_table_df(
    spark: SparkSession, table_name: str, rows: list[tuple]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(table_name, rows))


def create_visits_df(
    spark: SparkSession, visits: Iterable[tuple[str, int, int]]
) -> DataFrame:
    return create_df(spark, "user_id string, city int, project int", sorted(visits))


def collect_sorted(result: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return sorted(tuple(row) for row in result.collect())


def get_shuffle_columns(result: DataFrame) -> list[list[str]]:
    """Return the input columns of each shuffle exchange in the DataFrame's physical plan."""
    with redirect_stdout(StringIO()) as plan:
        result.explain("formatted")
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue(), re.MULTILINE
    )
    return [re.findall(r"(\w+)#", columns) for columns in exchange_inputs]


def run_queries(
    spark: SparkSession, folder: str, names: Iterable[str], action: str = "collect"
) -> dict[str, Future]:
    """Run queries concurrently, validating the schema and key uniqueness of each result.

    A query's failure is raised only when `result()` is called on its future.
    """
    queries_by_name = queries.get_queries_by_name()

    def run_and_validate(name: str):
        result_df = queries_by_name[name](spark, folder)
        assert ", ".join(map(" ".join, result_df.dtypes)) == COLUMNS[name].replace(
            "*", ""
        )
        collected = getattr(result_df, action)()
        if key_columns := re.findall(r"\*(\w+)", COLUMNS[name]):
            rows = (
                collected.select(key_columns).to_pylist()
                if isinstance(collected, pa.Table)
                else collected
            )
            assert len(
                {tuple(row[column] for column in key_columns) for row in rows}
            ) == len(rows)
        return collected

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_and_validate, name) for name in names}


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats within a tolerance."""

    def get_sort_key(row: dict) -> str:
        return repr([value for value in row.values() if not _contains_floats(value)])

    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    assert (
        from_arrow_schema(actual.schema).simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    for actual_row, expected_row in zip(
        *(sorted(table.to_pylist(), key=get_sort_key) for table in (actual, expected))
    ):
        approx_row = {
            k: pytest.approx(v, rel=1e-11, abs=1e-13) if _contains_floats(v) else v
            for k, v in expected_row.items()
        }
        assert actual_row == approx_row


def _contains_floats(value) -> bool:
    return isinstance(value, float) or (
        isinstance(value, list) and any(map(_contains_floats, value))
    )
