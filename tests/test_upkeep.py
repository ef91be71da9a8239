"""Tests that incremental tables reach the same state regardless of batching, input order, replays or interruptions."""

import pytest

from partsflow import Sources
from partsflow.operators import changes
from partsflow.operators.changes import VEHICLE_KEY
from partsflow.plans import upkeep
from partsflow.queries import fitment_sql, upkeep_sql
from partsflow.queries.upkeep import with_option_codes
from partsflow.sources.incremental import KeyedTable
from tests.comparison import assert_matches_sql, assert_same_rows, count_scanned_rows
from tests.tables import YEAR_END, create_df, make_rule, create_sources, utc


def test_late_arriving_change_does_not_overwrite_newer_change(spark, warehouse):
    def make_change(change_id: int, day: int, operation: str, vin: str) -> tuple:
        return (
            change_id,
            utc(2026, 1, day),
            operation,
            vin,
            f"day {day}",
            None,
            None,
            None,
            None,
        )

    snapshot_df = create_df(
        spark, "vehicles", [(vin, "first", None, None, None, None) for vin in "AABBCC"]
    )
    newer_df = create_df(
        spark,
        "vehicle_changes",
        [make_change(1, 9, "DELETE", "A"), make_change(2, 9, "UPSERT", "B")],
    )
    late_df = create_df(
        spark,
        "vehicle_changes",
        [make_change(3, 5, "UPSERT", "A"), make_change(4, 5, "DELETE", "B")],
    )
    table = upkeep.merge_change_log(
        warehouse, "vehicles", snapshot_df, newer_df, VEHICLE_KEY, batches=1
    )
    table.compact()
    upkeep.merge_batch(table, 4, late_df.union(newer_df))
    assert table.batch(4).isEmpty()
    assert_same_rows(
        table.current().select("vin", "market_code"),
        [("B", "day 9"), ("C", "first"), ("C", "first")],
    )


def test_merge_resumes_from_previous_run(spark, warehouse, messy, messy_folder):
    for change_limit, num_batches in ((50, 2), (None, 1), (None, 4)):
        sources = create_sources(
            spark, messy | {"rule_changes": messy["rule_changes"][:change_limit]}
        )
        merged_df = upkeep.merge_rule_changes(sources, warehouse, num_batches)
    actual_df = with_option_codes(merged_df.drop("last_changed_at"), "required_options")
    assert_matches_sql(actual_df, upkeep_sql.MERGE_RULE_CHANGES, messy_folder)
    assert (
        warehouse.read(f"{upkeep.RULES_TABLE}_changes")
        .select("batch_id")
        .distinct()
        .count()
        == 3
    )


def test_claim_upsert_handles_out_of_order_loads_after_failure(
    spark, warehouse, messy, messy_folder, monkeypatch
):
    loads = [
        create_sources(spark, {"warranty_claims": messy["warranty_claims"][start::2]})
        for start in (1, 0, 1)
    ]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "apply", lambda *args: 1 / 0)
        upkeep.upsert_claim_lines(loads[1], warehouse)
    for load in loads:
        current_df = upkeep.upsert_claim_lines(load, warehouse, batches=1)
    assert_matches_sql(current_df, upkeep_sql.UPSERT_CLAIM_LINES, messy_folder)
    assert upkeep.get_claims_table(warehouse).table.last_batch() == 2


def test_small_incremental_load_avoids_full_table_scan(spark, warehouse, configure):
    configure({"spark.sql.files.maxRecordsPerFile": "100"})

    def make_claim_line(claim_number: int, status: str, day: int) -> tuple:
        return (
            f"C{claim_number:04}",
            "V1",
            "US",
            "P1",
            YEAR_END,
            status,
            1.0,
            utc(2026, 1, day),
        )

    history_rows = [
        make_claim_line(i * 7 % 3000, "PENDING", 10 + i % 2) for i in range(3000)
    ]
    upkeep.upsert_claim_lines(
        create_sources(spark, {"warranty_claims": history_rows}), warehouse, batches=1
    )
    updated_sources = create_sources(
        spark,
        {
            "warranty_claims": [
                *history_rows,
                make_claim_line(5, "APPROVED", 20),
                make_claim_line(2900, "CANCELLED", 1),
            ]
        },
    )
    current_df = upkeep.upsert_claim_lines(
        updated_sources, warehouse, batches=1
    ).filter("version_count = 2")
    assert_same_rows(
        current_df.select("claim_id", "claim_status"),
        [("C0005", "APPROVED"), ("C2900", "PENDING")],
    )

    ingested_keys_df = (
        warehouse.read(f"{upkeep.CLAIMS_TABLE}_arrivals")
        .filter("batch_id = 2")
        .select("claim_id")
    )
    assert ingested_keys_df.count() == 2
    assert (
        4
        <= count_scanned_rows(
            upkeep.get_claims_table(warehouse).arrivals_of(ingested_keys_df),
            "claim_status",
        )
        <= 202
    )


def test_incremental_refresh_matches_only_new_changes(spark, warehouse, monkeypatch):
    def make_vehicle(vin: str) -> tuple:
        return vin, "US", "F", None, None, None

    change_logs = {
        "rule_changes": [
            (change_id, utc(2026, 1, 1), "UPSERT", *make_rule(f"X{change_id}", "P1"))
            for change_id in (1, 2)
        ],
        "vehicle_changes": [
            (change_id, utc(2026, 1, 1), "UPSERT", *make_vehicle(f"V{change_id}"))
            for change_id in (1, 2)
        ],
    }
    snapshots = {"parts_master": [("P1", True)], "vehicles": [], "fitment_rules": []}
    initial_changes = {name: entries[:1] for name, entries in change_logs.items()}
    upkeep.refresh_applicability(
        create_sources(spark, snapshots | initial_changes), warehouse, YEAR_END
    )
    matched_rows = []
    original_traced_matches = changes.traced_matches

    def traced_matches_spy(rules_df, vehicles_df):
        matched_rows.extend(
            original_traced_matches(rules_df, vehicles_df)
            .select("vin", "matched_rule_id")
            .collect()
        )
        return original_traced_matches(rules_df, vehicles_df)

    monkeypatch.setattr(changes, "traced_matches", traced_matches_spy)
    added_df = upkeep.refresh_applicability(
        create_sources(spark, snapshots | change_logs), warehouse, YEAR_END
    )
    assert_same_rows(matched_rows, [("V1", "X2"), ("V2", "X1"), ("V2", "X2")])
    assert_same_rows(added_df.select("vin", "matched_rule_id"), matched_rows)


def test_late_arriving_change_corrects_rule_history_periods(spark, warehouse):
    def make_changes_df(*change_specs: tuple):
        rows = [
            (change_id, utc(2026, 1, day), operation, *make_rule(rule_id, "P"))
            for change_id, day, operation, rule_id in change_specs
        ]
        return create_df(spark, "rule_changes", rows)

    history = upkeep.get_rule_history_table(warehouse)
    history.absorb(
        1,
        make_changes_df(
            (1, 1, "UPSERT", "X"), (2, 9, "UPSERT", "X"), (3, 1, "UPSERT", "Y")
        ),
    )
    history.absorb(
        2,
        make_changes_df(
            (4, 3, "UPSERT", "X"), (5, 6, "DELETE", "X"), (6, 1, "DELETE", "Y")
        ),
    )
    periods_df = history.table.current().selectExpr(
        "change_id", "revision", "datediff(recorded_to, recorded_from)"
    )
    assert_same_rows(periods_df, [(1, 1, 2), (4, 2, 3), (2, 3, None)])


def test_incremental_refresh_equals_full_rebuild(spark, warehouse, messy, messy_folder):
    initial_changes = {
        log_name: messy[log_name][:20]
        for log_name in ("rule_changes", "vehicle_changes")
    }
    upkeep.refresh_applicability(
        create_sources(spark, messy | initial_changes), warehouse, YEAR_END
    )
    sources = Sources.in_folder(spark, messy_folder)
    assert not upkeep.refresh_applicability(sources, warehouse, YEAR_END).isEmpty()
    assert upkeep.refresh_applicability(sources, warehouse, YEAR_END).isEmpty()
    rebuild_sql = fitment_sql.matches(
        fitment_sql.live_rules(rules=upkeep_sql.MERGED_RULES),
        upkeep_sql.MERGED_VEHICLES,
    )
    assert_matches_sql(
        warehouse.read(f"{upkeep.APPLICABILITY_TABLE}_20251231"),
        rebuild_sql,
        messy_folder,
    )
