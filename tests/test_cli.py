import json

import pytest

from partsflow import cli
from tests.messy import month_end
from tests.tables import YEAR_END, create_df, make_rule, utc, write_tables
from tests.worked_example import TABLES


@pytest.fixture
def run(warehouse, tmp_path, capsys):
    """Return a function that runs a CLI job against the test schema and parses its final JSON summary."""

    def run_job(*args: str) -> dict:
        cli.main([*args, "--schema", warehouse.schema, "--location", str(tmp_path)])
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    return run_job


def test_market_job_does_not_write_by_default(run, small_folder, tmp_path):
    summary = run("market", "--sources", small_folder, "--year", "2024", "--show", "3")
    assert (
        summary["status"],
        summary["reporting_year"],
        summary["tables_written"],
    ) == ("success", 2024, False)
    assert summary["reconciliation"]["optimized_only_mismatch_count"] == 0
    assert not list(tmp_path.iterdir())


def test_sales_to_forecast_end_to_end(run, small_folder):
    assert run("demand", "--sources", small_folder)["rows"] > 0
    summary = run(
        "forecast", "--models", "seasonal_naive", "--run-id", "trial", "--horizon", "6"
    )
    assert summary["run_id"] == "trial"
    assert [model["model"] for model in summary["models"]] == ["seasonal_naive"]


def test_forecast_supports_custom_column_names(spark, run, warehouse):
    orders_df = create_df(
        spark,
        "demand_history",
        [("P1|NA", month_end(month), 2.0) for month in range(36)],
    )
    warehouse.overwrite("orders", orders_df.toDF("item", "month", "units"))
    history_args = (
        "--history-table",
        "orders",
        "--series-column",
        "item",
        "--date-column",
        "month",
    )
    with pytest.raises(ValueError, match="orders lacks .* y_demand"):
        run("plan", *history_args)
    summary = run(
        "forecast",
        *history_args,
        "--target-column",
        "units",
        "--models",
        "seasonal_naive"
    )
    assert summary["models"][0]["series_count"] == 1
    assert run("plan", *history_args, "--target-column", "units")["rows"] == 3 * 12


def test_query_writes_parquet_output(spark, small_folder, tmp_path):
    cli.main(
        [
            "query",
            "active_parts",
            "--sources",
            small_folder,
            "--output",
            str(tmp_path / "parts"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "parts")).columns == ["part_number"]


def test_jobs_with_external_reference_data(run, tmp_path_factory):
    reference_tables = {
        "exclusion_rules": [make_rule("E1", "P5", bm_type="B2")],
        "trusted_decisions": [
            ("V1", "P1", "US", True),
            ("V1", "P3", "US", True),
            ("V1", "P5", "US", True),
        ],
    }
    folder = write_tables(tmp_path_factory.mktemp("sources"), TABLES | reference_tables)
    assert run("audit", "--sources", folder)["rows"] == 1
    assert run("exclusions", "--sources", folder)["rows"] == 8


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        (["applicability", "--as-of", "2025-12-30", "--small-rules"], {"rows": 11}),
        (["reconcile"], {"optimized_match_count": 8}),
        (["strict"], {"rows": 4, "uncovered": 4}),
        (["sketches"], {"rows": 4}),
        (["backfill", "--years", "2025", "2025"], {"rows": 4}),
        (["restate", "--closed-at", "2026-01-01"], {"rows": 3}),
        (["release", "--cutoffs", "2020-01-01"], {"releases": {"2020-01-01": "held"}}),
        (["merge", "claims", "--batches", "1"], {"rows": 3}),
        (["stream", "demand"], {"rows": 4}),
    ],
    ids=lambda value: value[0] if isinstance(value, list) else "",
)
def test_jobs_on_the_worked_example(run, tmp_path_factory, arguments, expected):
    summary = run(
        *arguments,
        "--sources",
        write_tables(tmp_path_factory.mktemp("sources"), TABLES)
    )
    assert expected.items() <= summary.items()


def test_incremental_updates_from_published_tables(run, warehouse, tmp_path_factory):
    folder = tmp_path_factory.mktemp("sources")
    source_args = ("--sources", write_tables(folder, TABLES))
    run("market", *source_args, "--write")
    incremental_batch = {
        "commercial_sales": [("SL9", "DE", "P5", YEAR_END, 1.0, utc(2026, 2, 1))],
        "rule_changes": [(1, utc(2026, 2, 1), "DELETE", *make_rule("X3", "P2"))],
        "vehicle_changes": [],
    }
    write_tables(folder, incremental_batch)
    with pytest.raises(ValueError, match="not those of 2024"):
        run(
            "restate",
            *source_args,
            "--from-published",
            "--closed-at",
            "2025-01-10",
            "--year",
            "2024"
        )
    assert (
        run("restate", *source_args, "--from-published", "--closed-at", "2026-01-10")[
            "rows"
        ]
        == 1
    )
    with pytest.raises(ValueError, match="those of 2025-12-31, not of 2024-12-31"):
        run("refresh", *source_args, "--from-published", "--as-of", "2024-12-31")
    assert run("refresh", *source_args, "--from-published")["rows"] == 1
    assert warehouse.read("current_parts_applicability_20251231").count() == 7
