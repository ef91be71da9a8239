from datetime import date

import pytest

from partsflow.plans import release
from partsflow.queries import market, market_sql
from partsflow.sources.incremental import PartitionedTable
from tests.comparison import assert_same_rows, connect
from tests.tables import DEFAULT_START_DATE, YEAR_END, make_rule, create_sources, utc

CUTOFFS = [date(2025, month, 1) for month in range(1, 6)]


def sales(count: int, loaded_at, market: str | None = "US") -> list[tuple]:
    return [("S1", market, "P1", YEAR_END, 1.0, loaded_at)] * count


TABLES = {
    "parts_master": [("P1", True)],
    "fitment_rules": [make_rule("X1", "P1")],
    "vehicles": [("V1", "US", "F", None, None, None)],
    "fleet": [("V1", "US", 3, DEFAULT_START_DATE, None, True)],
    "replacement_rates": [],
    "warranty_claims": [
        ("C1", "V1", "US", "P1", YEAR_END, "APPROVED", 2.0, utc(2025, 4, 2))
    ],
    "commercial_sales": [
        *sales(98, utc(2025, 1, 1)),
        *sales(1, utc(2025, 1, 5), market=""),
        *sales(1, utc(2025, 1, 31, 23, 59, 59), market=None),
        *sales(1, utc(2025, 3, 1), market=None),
        *sales(150, utc(2025, 4, 9)),
    ],
}

EXPECTED_RELEASE_LOG = [
    (CUTOFFS[0], 0, 0, "held", None, None, None, None),
    (CUTOFFS[1], 100, 1, "published", CUTOFFS[1], 1, 0.0, 98.0),
    (CUTOFFS[2], 0, 0, "held", CUTOFFS[1], 1, 0.0, 98.0),
    (CUTOFFS[3], 1, 1, "held", CUTOFFS[1], 1, 0.0, 98.0),
    (CUTOFFS[4], 152, 1, "published", CUTOFFS[4], 1, 2.0, 248.0),
]


def test_releases_are_validated_and_logged_once_across_retries(
    spark, warehouse, monkeypatch
):
    sources = create_sources(spark, TABLES)
    assert_same_rows(
        release.release_metrics(sources, warehouse, 2025, CUTOFFS[:4]),
        EXPECTED_RELEASE_LOG[:4],
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(PartitionedTable, "add", lambda *args: 1 / 0)
        release.release_metrics(sources, warehouse, 2025, CUTOFFS)
    assert_same_rows(
        release.release_metrics(sources, warehouse, 2025, CUTOFFS), EXPECTED_RELEASE_LOG
    )
    assert (
        spark.catalog.getTable(f"{warehouse}.{release.LIVE_TABLE}_2025").tableType
        == "MANAGED"
    )


def test_stricter_quality_threshold_blocks_release(spark, warehouse):
    log_df = release.release_metrics(
        create_sources(spark, TABLES),
        warehouse,
        2025,
        CUTOFFS[1:2],
        max_faulty_share=0.009,
    )
    assert_same_rows(log_df, [(CUTOFFS[1], 100, 1, "held", None, None, None, None)])
    assert not warehouse.exists(f"{release.LIVE_TABLE}_2025")


def test_controlled_release_logs_metrics_for_each_live_cutoff(spark, small_folder):
    log_rows = (
        market.controlled_release(spark, small_folder).orderBy("cutoff").collect()
    )
    conn = connect(small_folder)
    assert [(row.cutoff.year, row.cutoff.month) for row in log_rows[::5]] == [
        (2025, 4),
        (2026, 7),
    ] and log_rows[-1].live_cutoff
    for row in (row for row in log_rows if row.live_cutoff):
        metrics_sql = market_sql.metrics(
            loaded=f"loaded_at < TIMESTAMPTZ '{row.live_cutoff}'"
        )
        totals = conn.sql(
            f"SELECT count(*), sum(warranty_claim_qty), sum(commercial_sales_qty) FROM ({metrics_sql})"
        )
        assert_same_rows([row[-3:]], totals.fetchall())
