"""Tests for the physical plans that Spark would generate for large inputs."""

import re

import pytest

from partsflow import Sources
from partsflow.cli import all_queries
from partsflow.operators import market, market_reports, matching, warranty
from partsflow.plans import quarantine, release, sizing
from partsflow.queries import (
    RELEASE_CUTOFFS,
    market_sql,
    steps_sql,
    streams_sql,
    warranty_sql,
)
from partsflow.sources.scratch import materialize
from tests.comparison import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.tables import create_df

LAZY_QUERIES = [
    "applicability_between_dates",
    "calculate_market_metrics",
    "candidate_reduction",
    "claim_eligibility",
    "exhaustive_matches",
    "fitment_periods",
    "fleet_in_operation",
    "fleet_interval_conflicts",
    "forecast_intermittent",
    "observed_replacement_rates",
    "rule_reach",
    "rule_version_conflicts",
]


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plans_use_equi_joins_and_no_python_udfs(spark, small_folder, configure, name):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search(
        "CartesianProduct|NestedLoop|Python",
        get_physical_plan(all_queries()[name](spark, small_folder)),
    )


def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, small_folder, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_physical_plan(
        sizing.compute_metrics_for_year(Sources.in_folder(spark, small_folder), 2025)
    )
    for pushed_filter in (
        "GreaterThanOrEqual(sale_date,2025-01-01)",
        "EqualTo(claim_status,APPROVED)",
        "IsNull(valid_to)",
    ):
        assert pushed_filter in plan
    assert not re.search("sale_id|claim_id|loaded_at|rule_id", plan)


def test_joining_fleet_first_avoids_fitment_shuffle(spark, small_folder, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sources = Sources.in_folder(spark, small_folder)
    fleet_first_df = sizing.get_eligible_fleet_for_year(sources, 2025)
    fleet_last_df = market.eligible_fleet(
        sizing.resolve_fitments_for_year(sources, 2025), sources.fleet, 2025
    )
    post_match_plans = [
        get_physical_plan(df).partition("Join [model_type")[0]
        for df in (fleet_first_df, fleet_last_df)
    ]
    assert [plan.count("Exchange") for plan in post_match_plans] == [0, 1]
    assert_same_rows(fleet_first_df, fleet_last_df)


def test_metrics_shuffle_materialized_matches_once_without_sorting(
    spark, small_folder, configure
):
    sources = Sources.in_folder(spark, small_folder)
    matches_df = materialize(sizing.resolve_matches_for_year(sources, 2025))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(
        market.calculate_market_metrics(
            matches_df, sources.fleet, sources.rates, sources.claims, None, 2025
        )
    )
    assert "ShuffledHashJoin [vin" in plan and not re.search(
        r"hashpartitioning\(vin#\d+, part_number", plan
    )


@pytest.fixture(scope="module")
def eligible(spark, small_folder):
    return materialize(
        sizing.get_eligible_fleet_for_year(Sources.in_folder(spark, small_folder), 2025)
    )


def test_claim_lookup_avoids_sort_merge_join(spark, small_folder, configure, eligible):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    claims_df = Sources.in_folder(spark, small_folder).claims
    assert "SortMergeJoin" not in get_physical_plan(
        warranty.fit_replacement_rate_model(eligible, claims_df, 2025)
    )


def test_rate_lookup_avoids_sort_merge_join(spark, small_folder, configure, eligible):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "SortMergeJoin" not in get_physical_plan(
        market.attach_rates(eligible, Sources.in_folder(spark, small_folder).rates)
    )


def test_model_fitting_repartitions_for_parallelism(spark, small_folder):
    assert "REPARTITION_BY_NUM" in get_physical_plan(
        all_queries()["forecast_auto_ets"](spark, small_folder)
    )


def test_top_parts_query_uses_partial_window_group_limit(spark, small_folder):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(all_queries()["uncaptured_top_parts"](spark, small_folder)),
    )


@pytest.fixture
def large_sources(spark, messy_folder, configure) -> Sources:
    """Return sources with automatic broadcast joins disabled, so they are planned like large inputs."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return Sources.in_folder(spark, messy_folder)


def test_fitments_are_prefiltered_before_claim_lookup(
    spark, messy_folder, large_sources
):
    observed_rates_df = all_queries()["observed_replacement_rates"](spark, messy_folder)
    assert re.search(
        r"Join \[model_type.*claimed_bits#\d+L & ", get_physical_plan(observed_rates_df)
    )
    assert_matches_sql(
        observed_rates_df, warranty_sql.OBSERVED_REPLACEMENT_RATES, messy_folder
    )


def test_rate_schedules_are_aggregated_in_single_shuffle(eligible, large_sources):
    rated_df = market.attach_rates(eligible, large_sources.rates)
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\((?!coalesce)", get_physical_plan(rated_df)
            )
        )
        == 1
    )


def capture_stored_rows(module, monkeypatch) -> list:
    """Patch ``module.materialize`` and return a list that records each DataFrame passed to it."""
    captured_dfs = []
    monkeypatch.setattr(
        module, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    return captured_dfs


def test_strict_metrics_materialize_only_quarantined_vins(
    spark, messy_folder, warehouse, monkeypatch
):
    captured_dfs = capture_stored_rows(quarantine, monkeypatch)
    quarantine.publish_strict_metrics(
        Sources.in_folder(spark, messy_folder), warehouse, 2025
    )
    quarantined_df = warehouse.read(quarantine.UNRATED_VEHICLES_TABLE).select("vin")
    assert 0 < quarantined_df.count() < captured_dfs[0].count()
    assert_same_rows(captured_dfs[0].select("vin").dropna(), quarantined_df)


def test_rollup_counts_multi_market_vehicle_once_without_expanding_fitments(spark):
    fitments = [
        ("V1", "P", "DE"),
        ("V1", "P", "US"),
        ("V1", "Q", "US"),
        ("V2", "P", "DE"),
        ("V2", "Q", "DE"),
    ]
    rows = [(*fitment, True) for fitment in fitments] + [("V2", "P", "DE", False)]
    eligible_df = create_df(
        spark,
        "vin string, part_number string, market_code string, is_current boolean",
        rows,
    )
    qty_exprs = [
        f"1D AS {name}_qty"
        for name in ("total_market_potential", "warranty_claim", "commercial_sales")
    ]
    rollup_df = market_reports.market_rollup(
        eligible_df.selectExpr(*market.MARKET_PART, *qty_exprs).distinct(), eligible_df
    )
    assert not re.search("Expand.*vin#", get_physical_plan(rollup_df))
    expected = [
        ("DE", None, 2),
        ("US", None, 1),
        (None, "P", 2),
        (None, "Q", 2),
        (None, None, 2),
    ]
    assert_same_rows(
        rollup_df.select(*market.MARKET_PART, "eligible_vehicle_count"), expected
    )


def test_vehicle_deduplication_and_rebuild_detection_share_one_shuffle(
    large_sources, monkeypatch
):
    captured_dfs = capture_stored_rows(matching, monkeypatch)
    sizing.resolve_matches_for_year(large_sources, 2025)
    assert [
        get_physical_plan(df).count("Exchange")
        for df in captured_dfs
        if "vin" in df.columns
    ] == [1]


def test_materialized_candidate_rules_are_partitioned_by_model_and_variant(
    large_sources, monkeypatch
):
    captured_dfs = capture_stored_rows(matching, monkeypatch)
    sizing.resolve_matches_for_year(large_sources, 2025)
    last_shuffle = re.search("Exchange .*", get_physical_plan(captured_dfs[-1]))[0]
    assert "conditions" in captured_dfs[-1].columns and re.findall(
        r"(\w+)#", last_shuffle
    ) == ["model_type", "variant"]


def test_vehicles_are_not_reshuffled_after_fleet_join(
    messy_folder, large_sources, monkeypatch
):
    captured_dfs = capture_stored_rows(matching, monkeypatch)
    assert_matches_sql(
        sizing.compute_potential_for_year(large_sources, 2025),
        steps_sql.MARKET_POTENTIAL,
        messy_folder,
    )
    post_join_plan, join, _ = get_physical_plan(captured_dfs[0]).partition("Join [vin")
    assert join and "Exchange" not in post_join_plan


def test_fleet_ages_uses_single_shuffle(large_sources):
    assert (
        get_physical_plan(market.fleet_ages(large_sources.fleet)).count("Exchange") == 1
    )


def test_potential_aggregation_reuses_rate_join_partitioning(eligible, large_sources):
    post_join_plan, _, pre_join_plan = get_physical_plan(
        market.market_potential(eligible, large_sources.rates)
    ).partition("Join")
    assert (post_join_plan.count("Exchange"), pre_join_plan.count("Exchange")) == (0, 3)


def test_restatement_shuffles_vehicles_and_fleet_once_each(
    spark, messy_folder, large_sources, monkeypatch
):
    captured_dfs = capture_stored_rows(matching, monkeypatch)
    restated_df = all_queries()["restate_late_actuals"](spark, messy_folder)
    assert_matches_sql(restated_df, market_sql.RESTATE_LATE_ACTUALS, messy_folder)
    assert get_physical_plan(captured_dfs[0]).count("Exchange") == 2


def test_market_share_stream_shuffles_vehicles_and_fleet_once_each(
    spark, messy_folder, large_sources, monkeypatch
):
    captured_dfs = capture_stored_rows(matching, monkeypatch)
    shares_df = all_queries()["stream_market_share"](spark, messy_folder)
    assert_matches_sql(shares_df, streams_sql.STREAM_MARKET_SHARE, messy_folder)
    assert get_physical_plan(captured_dfs[0]).count("Exchange") == 2


def test_release_shuffles_vehicles_and_fleet_once_each(
    large_sources, warehouse, monkeypatch
):
    captured_dfs = capture_stored_rows(matching, monkeypatch)
    log_df = release.release_metrics(
        large_sources, warehouse, 2025, RELEASE_CUTOFFS[-1:], max_faulty_share=1
    )
    assert log_df.first().status == "published"
    assert get_physical_plan(captured_dfs[0]).count("Exchange") == 2
