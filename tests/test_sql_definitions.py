"""Tests that each query with a SQL definition returns the same columns, types and rows as that SQL."""

from functools import partial
from importlib import import_module

import pytest

from partsflow.cli import QUERY_MODULES, all_queries
from partsflow.session import run_concurrently
from tests.comparison import assert_matches_sql
from tests.messy import generate_messy_tables
from tests.tables import write_tables


def get_sql_definitions(module) -> dict[str, str]:
    sql_module = import_module(f"{module.__name__}_sql")
    query_names = [
        name
        for name, query in all_queries().items()
        if query.__module__ == module.__name__
    ]
    return {
        name: getattr(sql_module, name.upper())
        for name in query_names
        if hasattr(sql_module, name.upper())
    }


def assert_module_matches_its_sql(spark, module, data_dir: str) -> None:
    def find_mismatch(name: str, sql: str) -> str | None:
        try:
            assert_matches_sql(getattr(module, name)(spark, data_dir), sql, data_dir)
        except AssertionError as error:
            return f"{name}: {error}"
        return None

    checks = [
        partial(find_mismatch, name, sql)
        for name, sql in get_sql_definitions(module).items()
    ]
    assert checks
    assert [mismatch for mismatch in run_concurrently(spark, *checks) if mismatch] == []


parametrize_query_modules = pytest.mark.parametrize(
    "module", QUERY_MODULES, ids=lambda module: module.__name__.rpartition(".")[2]
)


@parametrize_query_modules
@pytest.mark.parametrize("tables", ["small_folder", "messy_folder"])
def test_queries_match_their_sql(spark, request, tables, module):
    assert_module_matches_its_sql(spark, module, request.getfixturevalue(tables))


@parametrize_query_modules
def test_queries_match_their_sql_with_auto_broadcast_and_ansi_disabled(
    spark, configure, tmp_path, module
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.ansi.enabled": "false",
        }
    )
    assert_module_matches_its_sql(
        spark, module, write_tables(tmp_path, generate_messy_tables(seed=2))
    )
