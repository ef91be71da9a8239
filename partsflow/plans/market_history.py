"""Multi-year backfill of market metrics and restatement of closed years for late-arriving data."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.operators.joins import null_safe_join
from partsflow.operators.market import (
    MARKET_PART,
    approved_claims,
    attach_actuals,
    sales_in_year,
)
from partsflow.operators.market_reports import with_prior_year_share
from partsflow.operators.market_years import potential_by_year
from partsflow.plans.sizing import (
    ACTUAL_SOURCES,
    POTENTIAL_SOURCES,
    compute_potential_for_year,
)
from partsflow.session import run_concurrently
from partsflow.sources.incremental import KeyedTable, PartitionedTable
from partsflow.sources.inputs import Sources
from partsflow.sources.schemas import MARKET_METRICS, require_columns
from partsflow.sources.scratch import materialize
from partsflow.sources.warehouse import Warehouse

YEARS_TABLE = "gold_market_potential_share_by_year"
RESTATED_TABLE = "gold_market_potential_share_restated"

_POTENTIAL_COLUMNS = (
    *MARKET_PART,
    "eligible_vehicle_count",
    "total_market_potential_qty",
)


def backfill_years(
    sources: Sources,
    warehouse: Warehouse,
    first_year: int,
    last_year: int,
    redo: bool = False,
) -> DataFrame:
    """Write one metrics partition per year and return the metrics with the prior year's share.

    Completed years are skipped unless ``redo`` is set, so an interrupted run resumes where it left off.
    """
    if first_year > last_year:
        raise ValueError(
            f"The first year, {first_year}, lies after the last, {last_year}"
        )
    table = PartitionedTable(
        warehouse, YEARS_TABLE, MARKET_METRICS, "reporting_year", "int"
    )
    pending_years = [
        year for year in range(first_year, last_year + 1) if redo or not table.has(year)
    ]
    if pending_years:
        *potential_inputs, claims, sales = sources.tables(
            *POTENTIAL_SOURCES, *ACTUAL_SOURCES
        )
        potential = materialize(potential_by_year(*potential_inputs, pending_years))

        def write_partition(year: int) -> None:
            table.replace(
                year,
                attach_actuals(
                    potential.filter(F.col("reporting_year") == year),
                    claims,
                    sales,
                    year,
                ),
            )

        run_concurrently(
            warehouse.spark, *[partial(write_partition, year) for year in pending_years]
        )
    metrics = table.read().select(*MARKET_METRICS.names)
    return with_prior_year_share(metrics).filter(
        F.col("reporting_year").between(first_year, last_year)
    )


def close_year(
    sources: Sources,
    warehouse: Warehouse,
    year: int,
    closed_at: datetime,
    published: DataFrame | None = None,
) -> KeyedTable:
    """Snapshot the year's metrics as of ``closed_at``, unless a snapshot already exists.

    Potential is reused from the ``published`` gold rows if given, to avoid rerunning the matcher. Claims and
    sales are always aggregated from rows loaded before ``closed_at``, since the gold rows may include later loads.
    """
    table = KeyedTable(
        warehouse, f"{RESTATED_TABLE}_{year}", MARKET_METRICS, MARKET_PART
    )
    if table.last_batch() is not None:
        return table
    if (
        published is not None
        and not published.filter(F.col("reporting_year") != year).isEmpty()
    ):
        raise ValueError(f"The published metrics are not those of {year}")
    potential = (
        compute_potential_for_year(sources, year)
        if published is None
        else published.select(*_POTENTIAL_COLUMNS)
    )
    claims, sales = (
        read_loaded_before(sources, name, closed_at) for name in ACTUAL_SOURCES
    )
    table.seed(attach_actuals(potential, claims, sales, year))
    return table


def read_loaded_before(sources: Sources, name: str, cutoff_ts: datetime) -> DataFrame:
    return _read_with_loaded_at(sources, name).filter(F.col("loaded_at") < cutoff_ts)


def _read_with_loaded_at(sources: Sources, name: str) -> DataFrame:
    require_columns(sources.table(name), name, ["loaded_at"])
    return sources.table(name)


def restate_late_actuals(
    sources: Sources, table: KeyedTable, year: int, closed_at: datetime
) -> DataFrame:
    """Restate a closed year's rows affected by late-arriving data and return their before and after values.

    The stored potential is reused, so the matcher is not rerun. Claims and sales for the affected rows
    are fully recomputed rather than incremented, so reruns do not double-count.
    """
    claims, sales = (_read_with_loaded_at(sources, name) for name in ACTUAL_SOURCES)
    actuals = approved_claims(claims, year).unionByName(
        sales_in_year(sales, year), allowMissingColumns=True
    )
    late_counts = (
        actuals.filter(F.col("loaded_at") >= closed_at)
        .groupBy(*MARKET_PART)
        .agg(F.count("*").alias("late_rows"))
    )
    closed_metrics = null_safe_join(
        table.seeded(), materialize(late_counts), MARKET_PART
    )
    batch_id = table.next_batch()
    table.apply(
        batch_id,
        attach_actuals(closed_metrics.select(*_POTENTIAL_COLUMNS), claims, sales, year),
    )

    def alias_actuals(prefix: str) -> list[str]:
        return [
            f"warranty_claim_qty AS {prefix}_claim_qty",
            f"commercial_sales_qty AS {prefix}_sales_qty",
            f"captured_market_share_pct AS {prefix}_share_pct",
        ]

    restated = table.batch(batch_id).selectExpr(
        *MARKET_PART, *alias_actuals("restated")
    )
    return null_safe_join(
        closed_metrics.selectExpr(*MARKET_PART, "late_rows", *alias_actuals("closed")),
        restated,
        MARKET_PART,
    )
