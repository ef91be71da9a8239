from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from partsflow import Sources, exhaustive_matches, resolve_applicability
from partsflow.operators import matching
from partsflow.operators.applicability import apply_exclusions
from partsflow.operators.rule_analysis import find_redundant_rules
from partsflow.plans.sizing import MATCH_SOURCES
from partsflow.queries.fitment_sql import RESOLVE_APPLICABILITY
from partsflow.sources.schemas import SchemaError
from partsflow.sources.scratch import materialize
from tests import worked_example
from tests.comparison import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.tables import YEAR_END, create_df, make_rule, create_sources


@pytest.fixture
def example(spark) -> list:
    return create_sources(spark, worked_example.TABLES).tables(*MATCH_SOURCES)


@pytest.mark.parametrize("matcher", [resolve_applicability, exhaustive_matches])
def test_worked_example(example, matcher):
    expected = [
        (rule_id, vin)
        for rule_id, vins in worked_example.EXPECTED_VINS_BY_RULE.items()
        for vin in vins
    ]
    assert_same_rows(
        matcher(*example, YEAR_END).select("matched_rule_id", "vin"), expected
    )


CODES = st.sampled_from(["a", "a", "", None, None])
OPTION_LISTS = st.none() | st.lists(st.sampled_from(["x", "y", None]), max_size=3)
MODEL_TYPES = st.sampled_from(["F", "F", None])
CONDITIONS = st.lists(
    st.tuples(MODEL_TYPES, CODES, CODES, CODES, OPTION_LISTS), min_size=15, max_size=40
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(rule_specs=CONDITIONS, builds=CONDITIONS)
def test_both_matchers_agree_with_brute_force_reference(spark, rule_specs, builds):
    def is_match(spec: tuple, build: tuple) -> bool:
        codes_match = all(
            required in (None, actual) for required, actual in zip(spec[:4], build)
        )
        return (
            spec[0] is not None
            and codes_match
            and set(spec[4] or []) <= set(build[4] or [])
        )

    rules = [
        make_rule(f"X{i}", "P", **dict(zip(matching.RULE_CONDITIONS, spec)))
        for i, spec in enumerate(rule_specs)
    ]
    vehicles = [
        (f"V{i}", market, model, bm, br, options)
        for i, (model, bm, br, market, options) in enumerate(builds)
    ]
    expected = [
        (f"X{r}", f"V{v}")
        for r, spec in enumerate(rule_specs)
        for v, build in enumerate(builds)
        if is_match(spec, build)
    ]
    tables = {
        "parts_master": [("P", True)] * 2,
        "vehicles": vehicles * 2,
        "fitment_rules": rules * 2,
    }
    for matcher in (resolve_applicability, exhaustive_matches):
        matches_df = matcher(
            *create_sources(spark, tables).tables(*MATCH_SOURCES), YEAR_END
        )
        assert_same_rows(matches_df.select("matched_rule_id", "vin"), expected)


def test_large_inputs_use_tiled_shuffle_join(spark, messy_folder, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    matches_df = resolve_applicability(
        *Sources.in_folder(spark, messy_folder).tables(*MATCH_SOURCES), YEAR_END
    )
    assert "left_slice" in get_physical_plan(matches_df)
    assert_matches_sql(matches_df, RESOLVE_APPLICABILITY, messy_folder)


@pytest.mark.parametrize("broadcast_rules", [False, True])
def test_matches_are_shuffled_only_for_vins_with_multiple_builds(
    spark, configure, broadcast_rules
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    vehicles = [("V1", "DE", "F", "B1", None, ["A", "B"])] * 2 + [
        ("V3", None, "F", None, "B1", None)
    ]
    vehicles += [
        ("V2", "US", "F", "B1", "R1", ["A"]),
        ("V2", "US", "F", "B2", "R1", ["B", None]),
    ]
    rules = [
        make_rule("X1", "P", model_type="F", required_options=[option])
        for option in "CAB"
    ]
    rules += [
        make_rule("X2", "P", model_type="F", **criteria)
        for criteria in ({"bm_type": "B1"}, {"market_code": "DE"})
    ]
    rules += [
        make_rule("X3", "P", model_type="F", **criteria)
        for criteria in ({"br_type": "B1"}, {"required_options": [None]})
    ]
    tables = {
        "parts_master": [("P", True)],
        "vehicles": vehicles,
        "fitment_rules": rules,
    }
    matches_df = resolve_applicability(
        *create_sources(spark, tables).tables(*MATCH_SOURCES), YEAR_END, broadcast_rules
    )
    assert (
        "Exchange" not in get_physical_plan(matches_df).partition("Join [model_type")[0]
    )
    expected = [
        ("V1", "X1"),
        ("V1", "X2"),
        ("V2", "X1"),
        ("V2", "X2"),
        ("V2", "X3"),
        ("V3", "X3"),
    ]
    assert_same_rows(matches_df.select("vin", "matched_rule_id"), expected)


def test_broadcasts_vehicles_when_only_vehicle_side_is_small(
    spark, messy_folder, monkeypatch
):
    monkeypatch.setattr(matching, "is_small", lambda df, copies=1: "vin" in df.columns)
    matches_df = resolve_applicability(
        *Sources.in_folder(spark, messy_folder).tables(*MATCH_SOURCES), YEAR_END
    )
    assert "Inner, BuildLeft" in get_physical_plan(matches_df)
    assert_matches_sql(matches_df, RESOLVE_APPLICABILITY, messy_folder)


@pytest.mark.parametrize(
    ("limit", "is_tiled"), [(matching.MAX_BROADCAST_BYTES, False), (100, True)]
)
def test_broadcast_rules_flag_respects_size_limit(
    spark, messy_folder, configure, monkeypatch, limit, is_tiled
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(matching, "MAX_BROADCAST_BYTES", limit)
    inputs = Sources.in_folder(spark, messy_folder).tables(*MATCH_SOURCES)
    matches_df = resolve_applicability(*inputs, YEAR_END, broadcast_rules=True)
    assert ("left_slice" in get_physical_plan(matches_df)) == is_tiled
    assert_matches_sql(matches_df, RESOLVE_APPLICABILITY, messy_folder)


@pytest.mark.parametrize(
    ("position", "column"), [(0, "is_active"), (1, "bm_type"), (2, "valid_to")]
)
def test_schema_error_names_missing_column(example, position, column):
    example[position] = example[position].drop(column)
    with pytest.raises(SchemaError, match=f"{MATCH_SOURCES[position]}.*{column}"):
        resolve_applicability(*example, YEAR_END)


def test_exclusions_apply_only_to_matching_fitments(spark, example):
    exclusions = [
        make_rule("E1", "P5", bm_type="B2"),
        make_rule("E2", "P1", required_options=["C"], fitment_position="REAR"),
        make_rule("E3", "P1", br_type="R2"),
        make_rule("E4", "P2", valid_to=date(2025, 1, 1)),
        make_rule("E5", "P1", br_type="R2", fitment_position="REAR"),
    ]
    matches_df = resolve_applicability(*example, YEAR_END)
    result_rows = apply_exclusions(
        matches_df,
        example[1],
        create_df(spark, "fitment_rules", exclusions * 2),
        YEAR_END,
    ).collect()
    excluded_rows = [
        (row.vin, row.matched_rule_id, row.excluded_by)
        for row in result_rows
        if not row.is_applicable
    ]
    assert len(result_rows) == 8
    assert_same_rows(
        excluded_rows, [("V4", "X4", "E1"), ("V1", "X2", "E2"), ("V2", "X2", "E3")]
    )


def test_exclusions_are_applied_in_single_join(spark, example, configure):
    matches_df = materialize(resolve_applicability(*example, YEAR_END))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    exclusions_df = create_df(
        spark, "fitment_rules", [make_rule("E1", "P5", bm_type="B2")]
    )
    result_df = apply_exclusions(matches_df, example[1], exclusions_df, YEAR_END)
    assert get_physical_plan(result_df).count("Join [coalesce(vin") == 1
    assert_same_rows(
        result_df.filter("NOT is_applicable").select("vin", "excluded_by"),
        [("V4", "E1")],
    )


def test_many_duplicate_rules_are_ranked_without_pairwise_comparison(spark):
    ids = [f"X{i:05}" for i in range(20_000)]
    rules_df = create_df(
        spark,
        "fitment_rules",
        [make_rule(rule_id, "P") for rule_id in ids]
        + [make_rule("A", "P", bm_type="B1")],
    )
    redundant_df = find_redundant_rules(rules_df).select(
        "rule_id", "covered_by", "covering_rule_count"
    )
    covered_by_lower_ids = [
        (rule_id, ids[0], rank) for rank, rule_id in enumerate(ids) if rank
    ]
    assert_same_rows(redundant_df, [*covered_by_lower_ids, ("A", ids[0], len(ids))])
