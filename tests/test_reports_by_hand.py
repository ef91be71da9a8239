"""Report tests on small synthetic inputs, with hand-computed results covering ties, nulls and boundaries."""

from datetime import date

import pytest

from partsflow.cli import all_queries
from tests.comparison import assert_same_rows
from tests.messy import month_end
from tests.tables import DEFAULT_START_DATE, YEAR_END, make_rule, utc, write_tables

PARTS = [("P1", True), ("P2", True), ("P3", True), ("retired", False)]


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, **tables: list[tuple]):
        return all_queries()[name](
            spark, write_tables(tmp_path, {"parts_master": PARTS, **tables})
        )

    return run_report


def vehicle(
    vin: str,
    market: str | None = "US",
    options: list | None = None,
    bm: str | None = "B1",
) -> tuple:
    return vin, market, "F", bm, "R1", options


def make_fleet_row(
    vin: str,
    valid_from: date | None = DEFAULT_START_DATE,
    valid_to: date | None = None,
    market="US",
) -> tuple:
    return vin, market, 3, valid_from, valid_to, True


def make_claim(
    claim_id: str,
    claim_date: date | None,
    vin="V1",
    part="P1",
    status="APPROVED",
    load=1,
) -> tuple:
    return claim_id, vin, "US", part, claim_date, status, 1.0, utc(2026, 1, load)


def history(series_id: str, demand_by_month: dict[int, float | None]) -> list[tuple]:
    return [
        (series_id, month_end(month), demand)
        for month, demand in demand_by_month.items()
    ]


def test_most_specific_match(report):
    rules = [
        # Match specificity takes precedence over a later valid_from and a lower rule ID.
        make_rule("Z", "P1", bm_type="B1"),
        make_rule("A", "P1", br_type="R1", valid_from=YEAR_END),
        make_rule("B", "P1", bm_type="B1", br_type="R1", valid_to=date(2025, 12, 30)),
        # Ties on specificity are broken by latest valid_from, then lowest rule ID, then lowest version (nulls first).
        make_rule("C", "P2"),
        make_rule("E", "P2", valid_from=YEAR_END),
        make_rule("D", "P2", valid_from=YEAR_END),
        *[make_rule("D", "P2", valid_from=YEAR_END, rule_version=None)] * 2,
        # Versions are strings, so "10" sorts before "9".
        *[
            make_rule("F", "P2", fitment_position="REAR", rule_version=version)
            for version in ("9", "10")
        ],
    ]
    assert_same_rows(
        report(
            "most_specific_match", fitment_rules=rules, vehicles=[vehicle("V1", None)]
        ),
        [
            ("V1", "P1", None, None, "bm_only", "Z", "1", 2),
            ("V1", "P2", None, None, "model_only", "D", None, 4),
            ("V1", "P2", None, "REAR", "model_only", "F", "10", 2),
        ],
    )


def test_fitment_periods(report):
    rules = [
        make_rule("A", "P1", valid_from=date(2024, 1, 1), valid_to=date(2024, 2, 28)),
        make_rule("B", "P1", valid_from=date(2024, 3, 1), valid_to=date(2024, 3, 1)),
        make_rule(
            "C",
            "P1",
            valid_from=date(2024, 3, 2),
            valid_to=date(2099, 12, 31),
            fitment_position="REAR",
        ),
        make_rule("D", "P2", valid_from=date(2030, 1, 1), valid_to=date(2030, 6, 1)),
        make_rule("E", "P2", valid_from=date(2030, 1, 1)),
        make_rule("F", "P3", valid_from=None),
        make_rule("G", "P3", valid_from=date(2024, 1, 2), valid_to=date(2024, 1, 1)),
    ]
    assert_same_rows(
        report("fitment_periods", fitment_rules=rules, vehicles=[vehicle("V1", None)]),
        [
            ("V1", "P1", None, date(2024, 1, 1), date(2024, 2, 28)),
            ("V1", "P1", None, date(2024, 3, 1), date(2099, 12, 31)),
            ("V1", "P2", None, date(2030, 1, 1), None),
        ],
    )


def test_rule_reach(report):
    vehicles = [
        vehicle("V1", options=["A"]),
        vehicle("V1", "NO"),
        vehicle("V2", "DE", bm="B2"),
    ]
    rules = [
        make_rule("all", "P1", valid_to=YEAR_END),
        make_rule("no model", "P1", model_type=None),
        make_rule("two faults", "P1", bm_type="B9", br_type="R9"),
        make_rule("each met apart", "P1", bm_type="B2", market_code="US"),
        make_rule("two rows", "P1", rule_version=None, br_type="R9"),
        make_rule("two rows", "P1", rule_version=None, required_options=["A", None]),
        make_rule("not yet", "P1", valid_from=date(2026, 1, 1)),
    ]
    assert_same_rows(
        report("rule_reach", fitment_rules=rules, vehicles=vehicles),
        [
            ("all", "1", None, 2, None),
            ("no model", "1", None, 0, "model_type"),
            ("two faults", "1", None, 0, "bm_type"),
            ("each met apart", "1", None, 0, "market_code"),
            ("two rows", None, None, 0, "required_options"),
        ],
    )


def test_option_near_misses(report):
    rules = [
        make_rule("A", "P1", required_options=["A", "B", "B"]),
        make_rule("B", "P1", required_options=["A", None]),
        make_rule("C", "P1", required_options=["B", "A"]),
    ]
    vehicles = [
        *[vehicle("one short", options=["A"])] * 2,
        vehicle("two short"),
        vehicle("refitted", options=["A"]),
        vehicle("refitted", options=["A", "B"]),
        vehicle("refitted", None, options=["B"]),
    ]
    assert_same_rows(
        report("option_near_misses", fitment_rules=rules, vehicles=vehicles),
        [("US", "P1", "B", 1), ("US", "P1", None, 1), (None, "P1", "A", 1)],
    )


def test_claim_eligibility(report):
    cases = [
        (make_claim("no date", None, vin="stranger"), "incomplete"),
        (
            make_claim("unknown", YEAR_END, vin="stranger", part="retired"),
            "unknown_vehicle",
        ),
        (make_claim("retired", YEAR_END, part="retired"), "no_active_part"),
        (make_claim("day before", date(2024, 12, 31)), "not_in_fleet"),
        (make_claim("first day", date(2025, 1, 1), status="REJECTED"), "eligible"),
        (make_claim("last day of rule", date(2025, 3, 31)), "eligible"),
        (make_claim("last day in fleet", date(2025, 4, 1)), "not_applicable"),
        (make_claim("day after", date(2025, 4, 2)), "not_in_fleet"),
    ]
    eligibility_df = report(
        "claim_eligibility",
        fitment_rules=[make_rule("A", "P1", valid_to=date(2025, 3, 31))],
        vehicles=[vehicle("V1")],
        fleet=[
            make_fleet_row("V1", date(2025, 1, 1), date(2025, 4, 1)),
            make_fleet_row("V1", None),
            make_fleet_row("V1", market="DE"),
        ],
        warranty_claims=[claim for claim, _ in cases]
        + [make_claim("first day", date(2025, 1, 1), load=2)],
    )
    assert_same_rows(
        eligibility_df, [(*claim[:5], eligibility) for claim, eligibility in cases]
    )


def test_repeat_claims(report):
    claims = [
        make_claim("C9", date(2025, 1, 1)),
        make_claim("C10", date(2025, 1, 1)),
        make_claim("cancelled", date(2025, 2, 1)),
        make_claim("cancelled", date(2025, 2, 1), status="CANCELLED", load=2),
        make_claim("day 90", date(2025, 4, 1)),
        make_claim("day 90", date(2025, 4, 1), load=2),
        make_claim("day 91", date(2025, 7, 1)),
        make_claim("undated", None),
        make_claim("no vin", YEAR_END, vin=None),
        make_claim("no vin either", YEAR_END, vin=None),
    ]
    assert_same_rows(
        report("repeat_claims", warranty_claims=claims),
        [
            ("C9", "V1", "P1", date(2025, 1, 1), "C10", 0),
            ("day 90", "V1", "P1", date(2025, 4, 1), "C9", 90),
        ],
    )


def test_fleet_in_operation(report):
    fleet = [
        make_fleet_row("from before", date(2019, 12, 31), date(2020, 1, 31)),
        make_fleet_row("one day", date(2020, 2, 29), date(2020, 2, 29)),
        make_fleet_row("between month ends", date(2021, 5, 1), date(2021, 5, 30)),
        make_fleet_row("three rows", date(2025, 11, 1), date(2025, 11, 30)),
        make_fleet_row("three rows", date(2025, 11, 30), date(2025, 12, 5)),
        make_fleet_row("three rows", date(2025, 12, 20)),
        make_fleet_row("never valid", None, market="DE"),
        make_fleet_row("no market", market=None),
    ]
    monthly_rows = report("fleet_in_operation", fleet=fleet).collect()
    assert len(monthly_rows) == 2 * 72
    assert_same_rows(
        [row for row in monthly_rows if any(row[2:])],
        [
            ("US", date(2020, 1, 31), 1, 0, 0),
            ("US", date(2020, 2, 29), 1, 1, 1),
            ("US", date(2020, 3, 31), 0, 0, 1),
            ("US", date(2025, 11, 30), 1, 1, 0),
            ("US", YEAR_END, 1, 0, 0),
        ],
    )


def test_rule_change_impact(report):
    changes = [
        # The higher change ID breaks timestamp ties, and a late-arriving older change is ignored.
        (1, utc(2026, 1, 5), "DELETE", *make_rule("A", "P1")),
        (2, utc(2026, 1, 5), "UPSERT", *make_rule("A", "P1", bm_type="B2")),
        (3, utc(2026, 1, 4), "DELETE", *make_rule("A", "P1")),
        (
            4,
            utc(2026, 1, 5),
            "UPSERT",
            *make_rule("B", "P2", rule_version=None, valid_to=date(2025, 12, 30)),
        ),
        (5, utc(2026, 1, 5), "UPSERT", *make_rule("C", "P3", valid_to=YEAR_END)),
    ]
    impact_df = report(
        "rule_change_impact",
        fitment_rules=[
            make_rule("A", "P1", bm_type="B1"),
            make_rule("B", "P2", rule_version=None),
            make_rule("C", "P3"),
        ],
        rule_changes=changes,
        vehicles=[vehicle("V1"), vehicle("V2", bm="B2")],
        fleet=[make_fleet_row("V1"), make_fleet_row("V2"), make_fleet_row("V2")],
        replacement_rates=[("P1", "US", 0, 3, 0.25, True)],
    )
    assert_same_rows(
        impact_df,
        [("US", "P1", 1, 1, 1, 1, 0.25, 0.5), ("US", "P2", 2, 0, 0, 2, 0.0, 0.0)],
    )


def test_forecast_intermittent(report):
    rows = [
        # Demand sizes 10, 20, 1 smooth to 10, 11, 10. Intervals 3, 13, 20 smooth to 3, 4, 5.6.
        *history("lumpy", {0: 0.0, 2: 10.0, 15: 20.0, 35: 1.0}),
        # Demand in 50 of 66 months gives a mean interval exactly at the 1.32 threshold; 51 of 66 is just below it.
        *history("on the limit", dict.fromkeys(range(50), 2.0)),
        *history("smooth", dict.fromkeys([*range(50), 65], 2.0)),
        *history("rejected", {0: 5.0, 1: None}),
    ]
    assert_same_rows(
        report("forecast_intermittent", demand_history=rows),
        [
            ("lumpy", month_end(month).date(), 10.0, 5.6, 10 / 5.6)
            for month in range(66, 78)
        ]
        + [
            ("on the limit", month_end(month).date(), 2.0, 1.0, 2.0)
            for month in range(66, 78)
        ],
    )


def test_forecast_intervals(report):
    # The 24 sorted forecast errors are -9, -9, -4, eighteen zeros, 3, 5 and 8. The bounds use the 3rd (-4) and 22nd (3).
    last_year_demand = [1.0, 1.0, 6.0, 13.0, 15.0, 18.0, *[10.0] * 6]
    rows = [
        *history("three years", dict(enumerate([*[10.0] * 24, *last_year_demand]))),
        *history("a month short", dict.fromkeys(range(1, 36), 1.0)),
        *history("rejected", {0: None}),
    ]
    intervals = [(1.0, 0.0, 4.0)] * 2 + [
        (6.0, 2.0, 9.0),
        (13.0, 9.0, 16.0),
        (15.0, 11.0, 18.0),
        (18.0, 14.0, 21.0),
    ]
    intervals += [(10.0, 6.0, 13.0)] * 6
    assert_same_rows(
        report("forecast_intervals", demand_history=rows),
        [
            ("three years", month_end(month).date(), *values, 24)
            for month, values in enumerate(intervals, start=36)
        ],
    )


def test_part_survival(report):
    fleet = [
        make_fleet_row("fails twice"),
        make_fleet_row("fails on leaving", valid_to=date(2020, 1, 11)),
        make_fleet_row("leaves", valid_to=date(2020, 1, 11)),
        make_fleet_row("moved", valid_to=date(2020, 1, 2)),
        make_fleet_row("moved", date(2021, 1, 1), market=None),
        make_fleet_row("lasts"),
        make_fleet_row("too old", date(2019, 12, 31)),
    ]
    claims = [
        make_claim("C1", date(2020, 1, 11), "fails twice"),
        make_claim("C2", date(2020, 3, 1), "fails twice"),
        make_claim("C3", date(2020, 1, 11), "fails on leaving"),
        make_claim("C4", date(2020, 1, 12), "leaves"),
        make_claim("C5", date(2020, 1, 31), "moved"),
        make_claim("C6", date(2020, 1, 5), "lasts"),
        make_claim("C6", date(2020, 1, 5), "lasts", status="CANCELLED", load=2),
        make_claim("C7", date(2026, 1, 1), "lasts"),
        make_claim("C8", date(2020, 1, 3), "too old"),
    ]
    vehicles = [vehicle(vin, market) for vin, *_ in fleet for market in ("US", "DE")]
    rules = [make_rule("A", "P1")]
    survival_df = report(
        "part_survival",
        fitment_rules=rules,
        vehicles=vehicles,
        fleet=fleet,
        warranty_claims=claims,
    )
    assert_same_rows(survival_df, [("P1", 10, 5, 2, 0.6), ("P1", 30, 2, 1, 0.3)])


def test_propose_missing_rules(report):
    cases = [
        (vehicle("gap", options=["B", "A", None, "C"]), [True, None]),
        (vehicle("has a rule", "DE", options=["A", "B", "A", None]), [True]),
        (vehicle("refused", options=["A", "B"]), [False, False]),
        (vehicle("refused without options"), [False]),
        (vehicle("disputed", options=["A"]), [True, False]),
        (vehicle("gap without codes", None, bm=None), [True]),
    ]
    proposals_df = report(
        "propose_missing_rules",
        fitment_rules=[make_rule("A", "P1", market_code="DE")],
        vehicles=[row for row, _ in cases],
        trusted_decisions=[
            (row[0], "P1", row[1], decision)
            for row, decisions in cases
            for decision in decisions
        ],
    )
    assert_same_rows(
        proposals_df,
        [("P1", "F", "B1", "R1", "A,B", 2, 1, 1), ("P1", "F", None, "R1", "", 3, 2, 2)],
    )
