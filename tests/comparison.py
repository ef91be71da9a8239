"""Test helpers for comparing Spark results with DuckDB results and with each other."""

import math
from collections.abc import Iterator
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from partsflow.sources.schemas import SCHEMAS


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table in ``folder``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        path = Path(folder, f"{table}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort by non-float values first, so that rounding errors cannot change which rows are compared."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def collect_tuples(rows: DataFrame | list) -> list[tuple]:
    return [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""
    actual = _sort_rows(collect_tuples(actual))
    expected = _sort_rows(collect_tuples(expected))
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_values_equal, actual_row, expected_row))
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, folder: str) -> None:
    """Assert that column names, types and rows match DuckDB's result for ``sql`` over the tables in ``folder``."""
    tables = (result_df.toArrow(), connect(folder).sql(sql).to_arrow_table())
    actual, expected = (
        [(field.name, field.type.id) for field in table.schema] for table in tables
    )
    assert actual == expected, f"{actual} != {expected}"
    assert_same_rows(*[list(zip(*table.to_pydict().values())) for table in tables])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once ``df`` has been collected, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def _iter_executed_nodes(df: DataFrame) -> Iterator:
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        children = node.children()
        nodes += (
            [node.plan()]
            if "QueryStage" in node.nodeName()
            else map(children.apply, range(children.size()))
        )
        yield node


def count_scanned_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and return the total number of rows output by Parquet scans that read ``column``."""
    count = 0
    for node in _iter_executed_nodes(df):
        if (
            node.nodeName().startswith("Scan parquet")
            and f"{column}#" in node.output().toString()
        ):
            count += node.metrics().apply("numOutputRows").value()
    return count


def count_shuffled_rows(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the number of records written by each shuffle, in ascending order."""
    shuffles = [
        node for node in _iter_executed_nodes(df) if node.nodeName() == "Exchange"
    ]
    return sorted(
        node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
    )
