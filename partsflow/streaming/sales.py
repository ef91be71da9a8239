"""Streaming demand and market share aggregations over sales. Late-arriving records are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.functions.measures import array_sum, share_pct
from partsflow.operators.demand import filter_complete_sales, monthly_demand
from partsflow.operators.market import MARKET_PART, sales_in_year
from partsflow.sources.incremental import KeyedTable, PartitionedTable
from partsflow.sources.warehouse import Warehouse
from partsflow.streaming.sink import LiveTable, start_streaming_sink

DEMAND_TABLE = "live_monthly_demand"
SHARE_TABLE = "live_market_share"

MONTHS = range(1, 13)


def stream_monthly_demand(
    sales_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> LiveTable:
    """Upsert each month whose demand changes. Redelivered sales are deduplicated on all columns."""
    demand_df = monthly_demand(filter_complete_sales(sales_df).dropDuplicates())
    table = KeyedTable(warehouse, DEMAND_TABLE, demand_df.schema, ["series_id", "ds"])
    return start_streaming_sink(demand_df, table, table.apply, every)


def stream_market_share(
    sales_df: DataFrame,
    potential_df: DataFrame,
    warehouse: Warehouse,
    year: int,
    every: str | None = None,
) -> LiveTable:
    """Maintain each month's year-to-date sales as a share of the annual market potential.

    The streaming state holds twelve monthly totals per market and part. Any sale re-emits all months
    for its key, so a late sale corrects the subsequent running totals. ``potential_df`` is snapshotted
    on the first run and never refreshed.
    """
    name = f"{SHARE_TABLE}_{year}"
    potential_df = warehouse.write_once(
        f"{name}_potential",
        potential_df.select(*MARKET_PART, "total_market_potential_qty"),
    )

    monthly_sums = [
        F.sum(F.when(F.month("sale_date") == month, F.col("sold_qty")))
        for month in MONTHS
    ]
    monthly_sales_df = (
        sales_in_year(sales_df, year)
        .groupBy(*MARKET_PART)
        .agg(F.array(*monthly_sums).alias("by_month"))
    )
    staging_table = PartitionedTable(
        warehouse, f"{name}_arrivals", monthly_sales_df.schema
    )

    def compute_shares(updates_df: DataFrame) -> DataFrame:
        return (
            updates_df.join(potential_df, list(MARKET_PART))
            .selectExpr("*", "posexplode(by_month) AS (earlier_months, month_qty)")
            .filter("month_qty IS NOT NULL")
            .select(
                *MARKET_PART,
                F.expr(
                    f"last_day(make_date({year}, earlier_months + 1, 1)) AS month_end"
                ),
                "month_qty",
                array_sum(
                    F.expr("array_compact(slice(by_month, 1, earlier_months + 1))")
                ).alias("year_to_date_qty"),
                "total_market_potential_qty",
            )
            .withColumn(
                "share_to_date_pct",
                share_pct("year_to_date_qty", "total_market_potential_qty"),
            )
        )

    table = KeyedTable(
        warehouse, name, compute_shares(staging_table.read()).schema, MARKET_PART
    )

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        staging_table.replace(batch_id, batch_df)
        table.apply(batch_id, compute_shares(staging_table.partition(batch_id)))

    return start_streaming_sink(monthly_sales_df, table, write_batch, every)
