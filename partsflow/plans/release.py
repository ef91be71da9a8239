"""Release market metrics only if the input passes data quality checks, otherwise keep the last good table."""

from collections.abc import Sequence
from contextlib import ExitStack
from datetime import date, datetime, time, timezone
from fractions import Fraction
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from partsflow.functions.dates import utc_date
from partsflow.operators.joins import held_by_key
from partsflow.operators.market import MARKET_PART, attach_actuals
from partsflow.plans.market_history import read_loaded_before
from partsflow.plans.sizing import ACTUAL_SOURCES, compute_potential_for_year
from partsflow.sources.incremental import PartitionedTable
from partsflow.sources.inputs import Sources
from partsflow.sources.schemas import create_single_row_df, require_columns
from partsflow.sources.scratch import materialize
from partsflow.sources.warehouse import Warehouse

LIVE_TABLE = "released_market_potential_share"
LOG_TABLE = "market_release_log"

MAX_FAULTY_SHARE = 0.01

# A claim or sales line is invalid if any of these required columns is null.
_NEEDED = {
    "warranty_claims": (*MARKET_PART, "claim_date", "replacement_qty"),
    "commercial_sales": (*MARKET_PART, "sale_date", "sold_qty"),
}

_LOG = (
    "cutoff date, new_lines long, faulty_lines long, status string, "
    "live_cutoff date, live_rows long, live_claim_qty double, live_sales_qty double"
)


def release_metrics(
    sources: Sources,
    warehouse: Warehouse,
    year: int,
    cutoffs: Sequence[date],
    max_faulty_share: float = MAX_FAULTY_SHARE,
) -> DataFrame:
    """Attempt a release for each cutoff in order and return the log of those attempts.

    Each release candidate holds the year's metrics from lines loaded before the cutoff date (UTC). It is
    held if no lines have arrived since the live release, or if the invalid fraction of new lines exceeds
    ``max_faulty_share``. Otherwise it overwrites the live table. In both cases the live table, if any, is
    read back and the outcome logged. Logged cutoffs are skipped, so an interrupted run is safe to retry.
    """
    if not 0 <= max_faulty_share <= 1:
        raise ValueError(
            f"The allowed share of faulty lines must lie from 0 to 1, not at {max_faulty_share}"
        )
    live_table = f"{LIVE_TABLE}_{year}"
    release_log = PartitionedTable(
        warehouse, f"{LOG_TABLE}_{year}", StructType.fromDDL(_LOG), "attempt", "string"
    )
    daily_counts = materialize(_count_daily_lines(sources))
    cache_stack = ExitStack()

    @cache
    def get_potential() -> DataFrame:
        return cache_stack.enter_context(
            held_by_key(
                materialize(compute_potential_for_year(sources, year)), *MARKET_PART
            )
        )

    # Use the log, not the live table, as the source of truth: a run may have failed between publishing and logging.
    live_cutoff = release_log.read().agg(F.max("live_cutoff")).first()[0]
    with cache_stack:
        for cutoff in cutoffs:
            if release_log.has(cutoff.isoformat()):
                continue
            new_count, invalid_count = _count_lines_between(
                daily_counts, live_cutoff, cutoff
            )
            checks_passed = new_count > 0 and Fraction(
                invalid_count, new_count
            ) <= Fraction(str(max_faulty_share))
            if checks_passed:
                cutoff_ts = datetime.combine(cutoff, time(), timezone.utc)
                claims, sales = (
                    read_loaded_before(sources, name, cutoff_ts)
                    for name in ACTUAL_SOURCES
                )
                warehouse.overwrite(
                    live_table, attach_actuals(get_potential(), claims, sales, year)
                )
                live_cutoff = cutoff
            live_totals = (
                _compute_totals(warehouse.read(live_table))
                if live_cutoff
                else (None, None, None)
            )
            log_entry = (
                cutoff,
                new_count,
                invalid_count,
                "published" if checks_passed else "held",
                live_cutoff,
                *live_totals,
            )
            release_log.add(
                cutoff.isoformat(),
                create_single_row_df(warehouse.spark, _LOG, log_entry),
            )
    return (
        release_log.read().filter(F.col("cutoff").isin(list(cutoffs))).drop("attempt")
    )


def _count_daily_lines(sources: Sources) -> DataFrame:
    """Count total and invalid claim and sales lines per UTC load date."""

    def flag_invalid_lines(name: str) -> DataFrame:
        require_columns(sources.table(name), name, ["loaded_at"])
        is_invalid = F.expr(
            " OR ".join(f"{column} IS NULL" for column in _NEEDED[name])
        )
        return sources.table(name).select(
            utc_date("loaded_at").alias("day"), is_invalid.alias("is_faulty")
        )

    claims, sales = map(flag_invalid_lines, ACTUAL_SOURCES)
    return (
        claims.union(sales)
        .groupBy("day")
        .agg(F.expr("count(*) AS lines"), F.expr("count_if(is_faulty) AS faulty"))
    )


def _count_lines_between(
    daily_counts: DataFrame, start_date: date | None, cutoff: date
) -> tuple[int, int]:
    counts_since_start = (
        daily_counts
        if start_date is None
        else daily_counts.filter(F.col("day") >= start_date)
    )
    return (
        counts_since_start.filter(F.col("day") < cutoff)
        .agg(F.sum("lines"), F.sum("faulty"))
        .fillna(0)
        .first()
    )


def _compute_totals(metrics: DataFrame) -> tuple[int, float, float]:
    return metrics.selectExpr(
        "count(*)",
        "coalesce(sum(warranty_claim_qty), 0D)",
        "coalesce(sum(commercial_sales_qty), 0D)",
    ).first()
