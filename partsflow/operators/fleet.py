"""Track the number of vehicles in operation over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partsflow.functions.dates import (
    month_end,
    months_since_epoch,
    valid_between,
    year_end,
)
from partsflow.operators.market import VEHICLE_IN_MARKET
from partsflow.operators.spans import merge_spans


def fleet_in_operation(fleet: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Count vehicles in operation, entries and exits per market at each month end in the year range.

    Each continuous interval produces one entry and one exit event rather than a row per month, and the
    vehicle count is their running sum. The month before the range supplies the opening balance.
    """
    opening_date = year_end(first_year - 1)
    closing_date = year_end(last_year)
    opening_month = months_since_epoch(F.lit(opening_date))
    closing_month = months_since_epoch(F.lit(closing_date))
    capped_valid_to = F.least("valid_to", F.lit(closing_date))
    month_spans = (
        fleet.filter(valid_between(opening_date, closing_date))
        .select(
            *VEHICLE_IN_MARKET,
            F.greatest(months_since_epoch("valid_from"), opening_month).alias("first"),
            (months_since_epoch(F.date_add(capped_valid_to, 1)) - 1).alias("last"),
        )
        .filter("market_code IS NOT NULL AND first <= last")
    )
    events = merge_spans(month_spans, VEHICLE_IN_MARKET).selectExpr(
        "market_code", "stack(2, first, 1, last + 1, -1) AS (month, move)"
    )
    month_spine = (
        fleet.select("market_code")
        .dropna()
        .distinct()
        .select("*", F.explode(F.sequence(opening_month, closing_month)), F.lit(0))
    )
    return (
        events.union(month_spine)
        .groupBy("market_code", "month")
        .agg(
            F.sum(F.sum("move"))
            .over(Window.partitionBy("market_code").orderBy("month"))
            .alias("vehicle_count"),
            F.expr("count_if(move > 0) AS entered_count"),
            F.expr("count_if(move < 0) AS left_count"),
        )
        .filter(F.col("month").between(opening_month + 1, closing_month))
        .select(
            "market_code",
            month_end("month").alias("month_end"),
            "vehicle_count",
            "entered_count",
            "left_count",
        )
    )
