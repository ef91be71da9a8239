"""Tests for shuffle volume and per-task data size in the market sizing jobs."""

import re

import pytest

from partsflow import Sources
from partsflow.operators import joins, market, matching
from partsflow.plans import market_history, release, sizing
from partsflow.queries import (
    CLOSED_AT,
    RELEASE_CUTOFFS,
    market_sql,
    steps_sql,
    streams,
    streams_sql,
)
from partsflow.sources.incremental import KeyedTable
from partsflow.sources.scratch import materialize
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    count_scanned_rows,
    count_shuffled_rows,
)
from tests.tables import create_df

ELIGIBLE_FLEET_SCHEMA = "market_code string, part_number string, vehicle_age_years int, fleet_rows long, is_current boolean"


@pytest.fixture
def without_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_adjacent_ages_are_shuffled_as_one_row(spark, without_broadcasts):
    eligible_df = materialize(
        create_df(
            spark,
            ELIGIBLE_FLEET_SCHEMA,
            [("US", "P1", age, 2, True) for age in range(32)],
        ).coalesce(1)
    )
    potential_df = market.market_potential(
        eligible_df,
        create_df(spark, "replacement_rates", [("P1", "US", 10, 19, 0.5, True)]),
    )
    assert count_shuffled_rows(potential_df) == [1, 2, 2]
    assert_same_rows(potential_df, [("US", "P1", 32, 10.0)])


@pytest.mark.parametrize("by_part", [False, True])
def test_age_cohorts_returns_one_row_per_age(spark, by_part):
    ages = [None, -(2**31), -17, -1, 0, 15, 16, 99, 2**31 - 1]
    rows = [
        ("US", "P1", age, *fleet_values)
        for age in ages
        for fleet_values in [(1, True), (3, True), (2, False)]
    ]
    cohorts_df = market.age_cohorts(
        create_df(spark, ELIGIBLE_FLEET_SCHEMA, [*rows, ("US", "P1", 1, 1, False)]),
        by_part=by_part,
    )
    assert_same_rows(
        cohorts_df, [*[("US", "P1", age, 6, 2) for age in ages], ("US", "P1", 1, 1, 0)]
    )


def test_sizing_scales_shuffle_partitions_above_session_default(
    spark, messy_folder, without_broadcasts, monkeypatch
):
    sources = Sources.in_folder(spark, messy_folder)
    captured_dfs = []
    vehicle_bytes = joins.estimate_partition_count(
        sources.vehicles, sources.fleet, bytes_per_task=1
    )
    monkeypatch.setattr(market, "VEHICLE_BYTES_PER_TASK", vehicle_bytes // 13)
    monkeypatch.setattr(
        market,
        "RATE_BYTES_PER_TASK",
        joins.estimate_partition_count(sources.rates, bytes_per_task=1) // 11,
    )
    monkeypatch.setattr(
        matching, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    potential_df = sizing.compute_potential_for_year(sources, 2025)
    assert re.findall(r"Exchange .*, (\d+)\)", get_physical_plan(captured_dfs[0])) == [
        "13",
        "13",
    ]
    assert re.findall(
        r"partitioning\(market_code#\d+, part_number#\d+, (\d+)\)",
        get_physical_plan(potential_df),
    ) == ["11", "11"]
    assert_matches_sql(potential_df, steps_sql.MARKET_POTENTIAL, messy_folder)


def test_estimate_partition_count_returns_none_for_unknown_size(spark):
    unknown_size_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), "vin string")
    assert (
        joins.estimate_partition_count(
            unknown_size_df.filter("vin IS NOT NULL"), bytes_per_task=2**20
        )
        is None
    )


def test_restatement_does_not_rescan_late_arriving_records(
    spark, warehouse, messy_folder
):
    sources = Sources.in_folder(spark, messy_folder)
    closed_metrics = market_history.close_year(sources, warehouse, 2025, CLOSED_AT)
    report_df = market_history.restate_late_actuals(
        sources, closed_metrics, 2025, CLOSED_AT
    )
    assert count_scanned_rows(report_df, "loaded_at") == 0
    assert_matches_sql(report_df, market_sql.RESTATE_LATE_ACTUALS, messy_folder)


def test_market_share_stream_backlog_is_read_without_shuffle(spark, messy_folder):
    shares_df = streams.stream_market_share(spark, messy_folder)
    assert sum(count_shuffled_rows(shares_df)) == 0
    assert_matches_sql(shares_df, streams_sql.STREAM_MARKET_SHARE, messy_folder)


def test_keyed_table_read_shuffles_only_keys_from_later_batches(spark, warehouse):
    initial_df = create_df(
        spark, "id int, batch int", [(key, 0) for key in [None, *range(50)]]
    )
    table = KeyedTable(warehouse, "things", initial_df.schema, ["id"])
    table.apply(0, initial_df)
    table.apply(1, create_df(spark, "id int, batch int", [(None, 1), (0, 1)]))
    assert sum(count_shuffled_rows(table.current())) == 2
    assert_same_rows(
        table.current(), [(None, 1), (0, 1), *[(key, 0) for key in range(1, 50)]]
    )


def test_release_shuffles_only_claims_and_sales(
    spark, warehouse, messy_folder, without_broadcasts, monkeypatch
):
    potential_dfs, shuffle_counts = [], []

    def attach_actuals_spy(potential_df, *actuals):
        candidate_df = market.attach_actuals(potential_df, *actuals)
        potential_dfs.append(potential_df)
        shuffle_counts.append(len(count_shuffled_rows(candidate_df)))
        return candidate_df

    monkeypatch.setattr(release, "attach_actuals", attach_actuals_spy)
    sources = Sources.in_folder(spark, messy_folder)
    release.release_metrics(
        sources, warehouse, 2025, RELEASE_CUTOFFS[3:5], max_faulty_share=1
    )
    assert shuffle_counts == [2, 2]
    assert not potential_dfs[0].storageLevel.useMemory
    expected_sql = market_sql.metrics(
        loaded=f"loaded_at < TIMESTAMPTZ '{RELEASE_CUTOFFS[4]}'"
    )
    assert_matches_sql(
        warehouse.read(f"{release.LIVE_TABLE}_2025"), expected_sql, messy_folder
    )
