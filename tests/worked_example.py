"""Test dataset of five vehicles and ten rules, with hand-calculated expected matches and metrics."""

from datetime import date

from tests.tables import DEFAULT_START_DATE, YEAR_END, make_rule, utc

LOAD_TIMESTAMP = utc(2026, 1, 1)

TABLES = {
    "parts_master": [
        ("P1", True),
        ("P1", True),
        ("P2", True),
        ("P3", False),
        ("P4", None),
        ("P5", True),
    ],
    "vehicles": [
        ("V1", "US", "F", "B1", "R1", ["A", "C"]),
        ("V2", "US", "F", "B1", "R2", ["B"]),
        ("V3", "DE", "F", None, "R1", None),
        ("V4", None, "F", "B2", "R2", []),
        ("V5", "US", "AF", "B1", "R1", ["A"]),
    ],
    "fitment_rules": [
        make_rule(
            "X1",
            "P1",
            bm_type="B1",
            br_type="R1",
            market_code="US",
            required_options=["A", "A"],
            valid_from=YEAR_END,
        ),
        make_rule("X2", "P1", bm_type="B1", fitment_position="REAR", valid_to=YEAR_END),
        make_rule("X3", "P2", br_type="R1", market_code="DE", required_options=[]),
        make_rule("X4", "P5"),
        make_rule("X5", "P2", model_type="AF", required_options=["A", "C"]),
        make_rule("X6", "P3"),
        make_rule("X7", "P4"),
        make_rule("X8", "P2", valid_to=date(2025, 12, 30)),
        make_rule("X9", "P2", model_type=None),
        make_rule("X10", "P2", is_active=False),
    ],
    "fleet": [
        ("V1", "US", 9, DEFAULT_START_DATE, date(2025, 6, 30), True),
        ("V1", "US", 10, date(2025, 7, 1), None, True),
        ("V2", "US", 25, DEFAULT_START_DATE, date(2025, 1, 1), True),
        ("V3", "DE", 5, YEAR_END, None, True),
        ("V4", None, 5, DEFAULT_START_DATE, None, True),
    ],
    "replacement_rates": [
        ("P1", "US", 0, 9, 0.25, True),
        ("P1", "US", 10, 20, 0.5, True),
        ("P2", "DE", 0, 9, 0.25, True),
        ("P2", "DE", 5, 12, 0.25, True),
        ("P5", "US", 0, 30, 0.5, False),
        ("P5", "DE", 0, 9, 0.125, True),
    ],
    "warranty_claims": [
        ("CL1", "V5", "US", "P1", date(2025, 3, 1), "APPROVED", 2.0, LOAD_TIMESTAMP),
        ("CL2", "V1", "US", "P1", date(2025, 3, 1), "approved", 7.0, LOAD_TIMESTAMP),
        ("CL3", "V1", "US", "P1", date(2024, 12, 31), "APPROVED", 7.0, LOAD_TIMESTAMP),
    ],
    "commercial_sales": [
        ("SL1", "US", "P1", date(2025, 1, 1), 3.0, LOAD_TIMESTAMP),
        ("SL2", "US", "P5", YEAR_END, 1.0, LOAD_TIMESTAMP),
        ("SL3", "FR", "P1", date(2025, 5, 5), 9.0, LOAD_TIMESTAMP),
        ("SL4", "DE", "P2", date(2025, 5, 5), 0.25, LOAD_TIMESTAMP),
    ],
}

EXPECTED_VINS_BY_RULE = {
    "X1": ["V1"],
    "X2": ["V1", "V2"],
    "X3": ["V3"],
    "X4": ["V1", "V2", "V3", "V4"],
}

EXPECTED_METRICS = [
    # The rates of both overlapping age bands are summed.
    ("DE", "P2", 2025, 1, 0.5, 0.0, 0.25, 50.0),
    # Market share is null when there are no sales.
    ("DE", "P5", 2025, 1, 0.125, 0.0, None, None),
    # V1 contributes one rate per fleet row, V2 matches no age band, and CL1 is the only approved claim in the year.
    ("US", "P1", 2025, 2, 0.75, 2.0, 3.0, 400.0),
    # The only replacement rate is inactive.
    ("US", "P5", 2025, 2, 0.0, 0.0, 1.0, None),
]
