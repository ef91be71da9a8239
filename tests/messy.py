"""Small synthetic source tables with a high rate of data quality issues.

Values are drawn from low-cardinality sets, so duplicate keys, adjacent intervals and ties are common.
"""

import calendar
import random
from datetime import date, datetime, timedelta

from tests.tables import utc

DAYS = [
    date(2019, 12, 31),
    date(2020, 1, 1),
    date(2020, 2, 29),
    date(2022, 6, 15),
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2025, 4, 1),
    date(2025, 6, 30),
    date(2025, 7, 1),
    date(2025, 12, 30),
    date(2025, 12, 31),
    date(2026, 1, 1),
]
MARKETS = ["NA", "NA", "NA", "NO", "NO", "na", "", None]
OPTIONS = ["A", "A", "B", "B", "C", "a", "", None]
PARTS = [f"P{number}" for number in range(9)] + ["p1", "P1 ", "Ｐ1", ""]
VINS = [f"V{number}" for number in range(40)] + [""]
LOAD_TIMESTAMPS = [
    utc(2025, 5, 1),
    utc(2025, 9, 1),
    utc(2026, 1, 9, 23, 59, 59),
    utc(2026, 1, 10),
    utc(2026, 2, 1),
]
FLAGS = [True] * 8 + [False, None]
QUANTITIES = [1.0, 1.0, 2.0, 0.25, 0.0, -1.0, None]
SALES_LINES = [
    "S1;NA;P1;2026-01-05;2",
    " S2 ; ; P1 ;; -0.5 ",
    "sale_id;market_code",
    " sale_id ;a;b;c;d",
    "S3;NA;P1;2026-02-30;1",
    "S4;NA;P1;2026-1-5;1",
    "S5;NA;P1;2026-01-05;1,5",
    "S6;NA;P1;2026-01-05;1.",
    "S7;NA;P1;2026-01-05;1;",
    "S8; NA;\tP1;2024-02-29;007",
    "S9;NA;P1;2026-01-05;1\n",
    ";;;;",
    "  ",
    "",
    None,
]


def month_end(offset: int) -> datetime:
    """Return midnight UTC on the last day of the month ``offset`` months after January 2020."""
    year, month = 2020 + offset // 12, offset % 12 + 1
    return utc(year, month, calendar.monthrange(year, month)[1])


def generate_messy_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    pick = rng.choice

    def make_rows(count: int, row_factory) -> list[tuple]:
        rows = [row_factory() for _ in range(count)]
        return rows + rng.choices(rows, k=count // 8)

    def random_options(max_size: int) -> list | None:
        return (
            None
            if rng.random() < 0.15
            else rng.choices(OPTIONS, k=rng.randint(0, max_size))
        )

    def random_validity() -> tuple:
        return (
            pick([*DAYS[:4], *DAYS, None]),
            pick([*DAYS, date(2099, 12, 31), *[None] * 12]),
            pick(FLAGS),
        )

    def random_type_codes(null_weight: int) -> tuple:
        nulls = [None] * null_weight
        model_type = pick(["F"] * 7 + ["G", "", None])
        return (
            model_type,
            pick(["B1", "B1", "B2", "", *nulls]),
            pick(["R1", "R1", "R2", "", *nulls]),
        )

    def random_rule() -> tuple:
        keys = (
            f"X{rng.randrange(25)}",
            pick(["1", "9", "10", None]),
            pick([*PARTS[:3], *PARTS, "gone", None]),
        )
        return (
            *keys,
            *random_type_codes(3),
            pick(MARKETS + [None] * 8),
            pick(["FRONT", "REAR", None]),
            random_options(2),
            *random_validity(),
        )

    def random_vehicle() -> tuple:
        return pick(VINS), pick(MARKETS), *random_type_codes(1), random_options(5)

    def random_fleet_record() -> tuple:
        return (
            pick([*VINS, "stray"]),
            pick(MARKETS),
            pick([-1, 0, 3, 9, 10, 12, 20, 40, 41, None]),
            *random_validity(),
        )

    def random_rate() -> tuple:
        age_bounds = pick([0, 0, 9, 10, 13, None]), pick([9, 9, 12, 20, 45, None])
        return (
            pick(PARTS),
            pick(MARKETS),
            *age_bounds,
            pick([0.0, 0.0625, 0.3, 1.5, None]),
            pick(FLAGS),
        )

    def random_claim() -> tuple:
        keys = (
            f"C{rng.randrange(450)}",
            pick([*VINS[:12], "stray", None]),
            pick(MARKETS),
        )
        status = pick(["APPROVED"] * 6 + ["approved", "CANCELLED", None])
        return (
            *keys,
            pick([*PARTS[:5], "gone", None]),
            pick([*DAYS, None]),
            status,
            pick(QUANTITIES),
            pick(LOAD_TIMESTAMPS),
        )

    def random_sale() -> tuple:
        keys = f"S{rng.randrange(300)}", pick(MARKETS), pick([*PARTS, "gone", None])
        return *keys, pick([*DAYS, None]), pick(QUANTITIES), pick(LOAD_TIMESTAMPS)

    def random_decision() -> tuple:
        keys = pick([*VINS[:25], "stray"]), pick([*PARTS, "gone", None]), pick(MARKETS)
        return *keys, pick([True, True, True, False, False, None])

    def make_change_log(count: int, row_factory) -> list[tuple]:
        operations = ["UPSERT", "UPSERT", "DELETE", "delete"]
        return [
            (3 * number - 20, pick(LOAD_TIMESTAMPS), pick(operations), *row_factory())
            for number in range(count)
        ]

    def random_series(series_id: str) -> list[tuple]:
        gap_rate = pick([0, 0, 0.2, 0.7])
        quantities = pick(
            [[0.0], [5.0], [4.0, 5.0, 6.5], [0.0, 1.0, 30.0], [1.0, 1.0, 50.0]]
        )
        months = [
            month
            for month in range(pick([0, 0, 11, 12, 13, 40]), pick([48, 48, 30]))
            if rng.random() >= gap_rate
        ]
        invalid_points = [
            (None, 1.0),
            (month_end(20) - timedelta(days=3), 1.0),
            (month_end(20), 1.0),
            (month_end(-1) + timedelta(seconds=86_399), 1.0),
            *[
                (month_end(-1), value)
                for value in (None, float("nan"), float("-inf"), -1.0)
            ],
        ]
        points = [
            (month_end(month), pick(quantities)) for month in months
        ] + rng.sample(invalid_points, pick([0, 0, 0, 1, 2]))
        return [(series_id, *point) for point in points]

    part_numbers = [*PARTS, *[f"Q{number}" for number in range(15)]]
    return {
        "parts_master": make_rows(24, lambda: (pick(PARTS), pick(FLAGS))),
        "fitment_rules": make_rows(260, random_rule),
        "vehicles": make_rows(110, random_vehicle),
        "fleet": make_rows(240, random_fleet_record),
        "replacement_rates": make_rows(130, random_rate),
        "warranty_claims": make_rows(700, random_claim),
        "commercial_sales": make_rows(400, random_sale),
        "demand_history": [
            row for number in range(50) for row in random_series(f"D{number}")
        ]
        + [("undated", None, 1.0)],
        "part_supersessions": make_rows(
            36,
            lambda: (
                pick(part_numbers),
                pick([*part_numbers, None]),
                pick([*DAYS[-4:], None]),
            ),
        ),
        "rule_changes": make_change_log(120, random_rule),
        "vehicle_changes": make_change_log(45, random_vehicle),
        "extract_lines": [
            (line_id, "commercial_sales", "sales.csv", text)
            for line_id, text in enumerate(SALES_LINES * 2)
        ],
        "exclusion_rules": make_rows(60, random_rule),
        "trusted_decisions": make_rows(700, random_decision),
    }
