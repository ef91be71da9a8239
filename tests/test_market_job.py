import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from partsflow import Sources, run_demo_job, run_market_job
from partsflow.operators import reconciliation
from partsflow.operators.matching import active_parts
from partsflow.plans import market_history, market_job, quarantine, sizing, stand_ins
from partsflow.queries import CLOSED_AT, market_sql, steps, steps_sql
from partsflow.queries.market import demo_market_job
from partsflow.sources import demo
from partsflow.sources.incremental import PartitionedTable
from partsflow.sources.schemas import SchemaError
from tests.comparison import assert_matches_sql, assert_same_rows, connect
from tests.tables import create_df, create_sources, spark_hash
from tests.worked_example import EXPECTED_METRICS, TABLES


def test_nothing_is_written_by_default(spark, warehouse):
    run = run_market_job(create_sources(spark, TABLES), warehouse)
    assert_same_rows(run.metrics, EXPECTED_METRICS)
    assert not spark.catalog.databaseExists(warehouse.schema)
    assert json.loads(run.summary_json())["row_counts"] == {}


def test_rerun_after_failure_writes_all_tables(spark, warehouse, monkeypatch):
    sources = create_sources(spark, TABLES)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(market_job, "calculate_market_metrics", lambda *args: 1 / 0)
        market_job.publish_layers(sources, warehouse)

    run = run_market_job(sources, warehouse, write=True)
    source_counts = {
        table: len(TABLES[source]) for table, source in market_job.SOURCE_COPIES.items()
    }
    assert run.summary["row_counts"] == {
        **source_counts,
        "silver_parts_applicability": 8,
        "gold_market_potential_share": 4,
    }
    assert [
        table.tableType for table in spark.catalog.listTables(warehouse.schema)
    ] == ["MANAGED"] * 9
    assert_same_rows(run.metrics, EXPECTED_METRICS)


def test_failed_write_preserves_existing_tables(spark, warehouse):
    sources = create_sources(spark, TABLES)
    market_job.publish_layers(sources, warehouse)
    failing_sales_df = sources.sales.withColumn(
        "sold_qty", F.expr("double(raise_error(sale_id || ' is unreadable'))")
    )
    with pytest.raises(Exception, match="is unreadable"):
        market_job.publish_layers(
            sources.with_tables(commercial_sales=failing_sales_df), warehouse
        )
    assert spark.table(f"{warehouse}.silver_sales").count() == len(
        TABLES["commercial_sales"]
    )
    assert_same_rows(
        spark.table(f"{warehouse}.{market_job.METRICS_TABLE}"), EXPECTED_METRICS
    )
    market_job.publish_layers(sources, warehouse)
    assert [
        table.tableType for table in spark.catalog.listTables(warehouse.schema)
    ] == ["MANAGED"] * 9


def test_restatement_from_metrics_published_after_year_close(
    spark, warehouse, messy_folder
):
    sources = Sources.in_folder(spark, messy_folder)
    published_df = warehouse.overwrite(
        market_job.METRICS_TABLE, sizing.compute_metrics_for_year(sources, 2025)
    )
    closed_table = market_history.close_year(
        sources, warehouse, 2025, CLOSED_AT, published_df
    )
    restated_df = market_history.restate_late_actuals(
        sources, closed_table, 2025, CLOSED_AT
    )
    assert_matches_sql(restated_df, market_sql.RESTATE_LATE_ACTUALS, messy_folder)
    assert_same_rows(closed_table.current(), published_df)


def test_placeholder_rules_and_rates_yield_positive_potential(spark, small_folder):
    base = Sources.in_folder(spark, small_folder)
    rules_df = stand_ins.generate_placeholder_rules(base.parts, base.vehicles)
    rates_df = stand_ins.generate_placeholder_rates(base.parts, base.vehicles)
    sources = base.with_tables(
        fitment_rules=rules_df,
        replacement_rates=rates_df,
        fleet=demo.derive_fleet(base.vehicles),
    )
    assert rules_df.count() == base.parts.count()
    assert_same_rows(
        sizing.resolve_fitments_for_year(sources, 2025)
        .select("part_number")
        .distinct(),
        active_parts(base.parts),
    )
    assert (
        sizing.compute_potential_for_year(sources, 2025)
        .agg(F.min("total_market_potential_qty"))
        .first()[0]
        > 0
    )


def test_matcher_mismatch_fails_job_before_publishing(spark, warehouse, monkeypatch):
    original_matcher = reconciliation.resolve_applicability
    monkeypatch.setattr(
        reconciliation,
        "resolve_applicability",
        lambda *args: original_matcher(*args).filter("vin <> 'V3'"),
    )
    with pytest.raises(reconciliation.MatcherMismatch):
        run_market_job(create_sources(spark, TABLES), warehouse, write=True)
    assert not spark.catalog.databaseExists(warehouse.schema)


def test_missing_column_fails_job_before_publishing(spark, warehouse):
    tables = {
        name: create_df(spark, name, rows).drop("sold_qty")
        for name, rows in TABLES.items()
    }
    with pytest.raises(SchemaError, match="commercial_sales.*sold_qty"):
        run_market_job(Sources.of(spark, **tables), warehouse, write=True)
    assert not spark.catalog.databaseExists(warehouse.schema)


def test_demo_job_summary_at_default_size(warehouse):
    summary = run_demo_job(warehouse, write=True).summary
    assert summary["row_counts"] == {
        "bronze_parts_master": 500,
        "bronze_vehicles": 10_000,
        "bronze_fleet": 10_000,
        "silver_fitment_rules": 500,
        "silver_parts_applicability": 485_848,
        "silver_replacement_rates": 4_000,
        "silver_claims": 13_013,
        "silver_sales": 21_032,
        "gold_market_potential_share": 500,
    }
    assert summary["reconciliation"]["naive_candidate_pairs"] == 2_000_000
    assert summary["reconciliation"]["optimized_match_count"] == 194_173
    assert round(summary["reconciliation"]["candidate_reduction_pct"], 2) == 90.29


def test_demo_metrics_match_brute_force_reference(spark, messy, messy_folder):
    fitments_by_key = defaultdict(list)
    for i in range(len(messy["vehicles"])):
        for j in range(i % 8, 500, 8):
            if j % 3 or not i % 3:
                vin, part = f"VIN{i:010}", f"PART-{j:06}"
                rate = 0.035 if spark_hash(vin) % 21 < 10 else 0.075
                key_hash = spark_hash(vin, part)
                market = ("US", "DE", "FR", "UK")[i % 4]
                fitments_by_key[market, part].append(
                    (1, rate, float(key_hash % 37 == 0), float(key_hash % 23 == 0))
                )
    expected = []
    for key, fitments in fitments_by_key.items():
        vehicle_count, potential, claim_qty, sold_qty = map(sum, zip(*fitments))
        expected.append(
            (
                *key,
                2025,
                vehicle_count,
                potential,
                claim_qty,
                sold_qty or None,
                100 * sold_qty / potential or None,
            )
        )
    assert_same_rows(demo_market_job(spark, messy_folder), expected)


@pytest.mark.parametrize("counts", [(0, 5), (5, 0), (-1, 5)])
def test_demo_requires_at_least_one_vehicle_and_part(warehouse, counts):
    with pytest.raises(ValueError, match="at least 1"):
        run_demo_job(warehouse, *counts)


def test_placeholder_rows_are_derived_from_key_hashes(spark, messy, messy_folder):
    fitments = connect(messy_folder).sql(steps_sql.DISTINCT_FITMENTS).fetchall()
    for query, modulus in ((steps.sample_claims, 37), (steps.sample_sales, 23)):
        expected_sample = [
            (part, market)
            for vin, part, market in fitments
            if spark_hash(vin, part) % modulus == 0
        ]
        assert_same_rows(
            query(spark, messy_folder).select("part_number", "market_code"),
            expected_sample,
        )
    expected_ages = [(vin, spark_hash(vin) % 21) for vin, *_ in messy["vehicles"]]
    assert_same_rows(
        steps.derive_fleet(spark, messy_folder).select("vin", "vehicle_age_years"),
        expected_ages,
    )


def test_strict_metrics_account_for_all_quarantined_rows(spark, warehouse, messy):
    metrics = quarantine.publish_strict_metrics(
        create_sources(spark, messy), warehouse, 2025
    ).collect()
    clean_rates = warehouse.read(quarantine.CLEAN_RATES_TABLE).collect()
    quarantined_rates = warehouse.read(quarantine.OVERLAPPING_RATES_TABLE).collect()
    assert_same_rows(clean_rates + quarantined_rates, messy["replacement_rates"])
    assert len(quarantined_rates) == sum(
        band.row_count
        for band in warehouse.read(quarantine.OVERLAP_REPORT_TABLE).collect()
    )
    unrated_df = warehouse.read(quarantine.UNRATED_VEHICLES_TABLE)
    assert unrated_df.count() == sum(row.unrated_vehicle_count for row in metrics)


def test_backfill_resumes_and_reprocesses_individual_years(
    spark, warehouse, monkeypatch
):
    attempted_years = []
    original_replace = PartitionedTable.replace

    def fail_first_2024_write(table, year, df):
        attempted_years.append(year)
        if year == 2024 and attempted_years.count(year) == 1:
            raise InterruptedError
        original_replace(table, year, df)

    monkeypatch.setattr(PartitionedTable, "replace", fail_first_2024_write)
    sources = create_sources(spark, TABLES)
    with pytest.raises(InterruptedError):
        market_history.backfill_years(sources, warehouse, 2024, 2025)
    market_history.backfill_years(sources, warehouse, 2024, 2025)
    assert sorted(attempted_years) == [2024, 2024, 2025]

    market_history.backfill_years(
        create_sources(spark, TABLES | {"fleet": []}), warehouse, 2024, 2024, redo=True
    )
    history_df = market_history.backfill_years(sources, warehouse, 2024, 2025)
    assert_same_rows(history_df, [(*row, None) for row in EXPECTED_METRICS])


def test_restatement_is_idempotent_and_matches_full_rebuild(
    spark, warehouse, messy_folder
):
    sources = Sources.in_folder(spark, messy_folder)
    for _ in range(2):
        table = market_history.close_year(sources, warehouse, 2025, CLOSED_AT)
        report_df = market_history.restate_late_actuals(sources, table, 2025, CLOSED_AT)
    assert_matches_sql(report_df, market_sql.RESTATE_LATE_ACTUALS, messy_folder)
    assert_matches_sql(table.current(), market_sql.MARKET_POTENTIAL_SHARE, messy_folder)
    assert (
        table.batch(table.last_batch()).count()
        == report_df.count()
        < table.current().count()
    )
