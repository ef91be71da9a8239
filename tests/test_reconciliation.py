import pytest

from partsflow import exhaustive_matches, reconcile_matchers, resolve_applicability
from partsflow.operators import reconciliation
from partsflow.plans.sizing import MATCH_SOURCES
from tests.comparison import assert_same_rows
from tests.tables import YEAR_END, create_df, make_rule, create_sources, spark_hash
from tests.worked_example import TABLES


@pytest.fixture
def example(spark) -> list:
    return create_sources(spark, TABLES).tables(*MATCH_SOURCES)


def test_match_comparison_is_null_safe(example):
    counts = reconciliation.assert_no_mismatches(reconcile_matchers(*example, YEAR_END))
    expected = [5, 3, 15, 7, 8, 8, 0, 0, pytest.approx(100 * 8 / 15)]
    assert [counts[name] for name in reconciliation.RECONCILIATION_COLUMNS] == expected


@pytest.mark.parametrize("guarded", [exhaustive_matches, reconcile_matchers])
def test_candidate_pair_limit_is_inclusive(example, guarded):
    guarded(*example, YEAR_END, max_candidate_pairs=15)
    with pytest.raises(ValueError, match="15 candidate pairs"):
        guarded(*example, YEAR_END, max_candidate_pairs=14)


def test_mismatches_are_counted_in_both_directions(example):
    matches_df = resolve_applicability(*example, YEAR_END)
    candidate_space = reconciliation.check_candidate_pairs(*example[:2])
    report = reconciliation.compare_matches(
        candidate_space,
        matches_df.filter("vin <> 'V4'"),
        matches_df.filter("vin <> 'V2'"),
    )
    with pytest.raises(
        reconciliation.MatcherMismatch,
        match="baseline_only.*: 1, 'optimized_only.*: 2,",
    ):
        reconciliation.assert_no_mismatches(report)


def test_checksum_equals_sum_over_all_pairs(spark, messy):
    active_parts = {part for part, is_active in messy["parts_master"] if is_active}
    pairs = [
        (vehicle[0], part) for vehicle in messy["vehicles"] for part in active_parts
    ]
    checksum = (
        sum(spark_hash(vin) * spark_hash(part) for vin, part in pairs)
        % reconciliation.CHECKSUM_PRIME
    )
    sources = create_sources(spark, messy)
    expected = reconciliation.CandidateSpace(
        len(messy["vehicles"]), len(active_parts), len(pairs), checksum
    )
    assert (
        reconciliation.check_candidate_pairs(sources.parts, sources.vehicles)
        == expected
    )


def test_sample_orders_by_every_column(spark, example):
    option_lists = [None, [], [None], ["A"], ["A", None], ["A", "A"], ["B"]]
    vehicles_df = create_df(
        spark,
        "vehicles",
        [("V", "US", "F", None, None, options) for options in reversed(option_lists)],
    )
    sample = reconciliation.bounded_sample(
        example[0], vehicles_df, example[2], n_vehicles=5, n_parts=2
    )
    assert [row.installed_options for row in sample.vehicles.collect()] == option_lists[
        :5
    ]
    assert_same_rows(sample.rules.select("rule_id"), [("X1",), ("X2",)])


def test_audit_reports_reason_for_each_mismatch(spark, example):
    parts_df, vehicles_df, rules_df = example
    mismatches = {
        ("V9", "P1", "US", True): ("unknown_vehicle", None),
        ("V1", "P9", "US", True): ("unknown_part", None),
        ("V1", "P3", "US", True): ("inactive_part", "X6"),
        ("V5", "P1", "US", True): ("no_rule_for_vehicle", None),
        ("V5", "P2", "US", True): ("missing_option", "X5"),
        ("V1", "P2", "US", True): ("rule_not_in_force", "X10"),
        ("V4", "P5", None, False): ("rule_fits", "X4"),
    }
    non_conflicting = [
        ("V1", "P1", "US", True),
        ("V3", "P1", "DE", False),
        ("V2", "P1", "US", None),
    ]
    schema = "vin string, part_number string, market_code string, trusted_fits boolean"
    decisions_df = create_df(
        spark, schema, [*mismatches, *mismatches, *non_conflicting]
    )
    audit_df = reconciliation.audit_decisions(
        decisions_df, parts_df, vehicles_df, rules_df, YEAR_END
    )
    assert_same_rows(
        audit_df.dropna(subset="trusted_fits"),
        [(*decision, *reason) for decision, reason in mismatches.items()],
    )


def test_audit_reports_fitments_missing_from_trusted_decisions(spark):
    parts_df = create_df(
        spark,
        "parts_master",
        [("P1", True), ("P2", True), ("P3", True), ("retired", False)],
    )
    vehicles_df = create_df(
        spark,
        "vehicles",
        [(vin, "US", "F", None, None, None) for vin in ("listed", "never listed")],
    )
    rules_df = create_df(
        spark,
        "fitment_rules",
        [make_rule(f"X{part}", part) for part in ("P1", "P2", "P3", "retired")],
    )
    decisions_df = create_df(
        spark,
        "trusted_decisions",
        [("listed", "P1", "US", True), ("listed", "P3", "US", None)],
    )
    assert_same_rows(
        reconciliation.audit_decisions(
            decisions_df, parts_df, vehicles_df, rules_df, YEAR_END
        ),
        [
            ("listed", "P2", "US", None, "not_in_trusted", "XP2"),
            ("listed", "P3", "US", None, "not_in_trusted", "XP3"),
        ],
    )
