"""Operations on closed intervals of days, months or ages, stored in the integer columns ``first`` and ``last``.

All window functions run over a key's distinct endpoints, whose number is bounded by the calendar.
Even a skewed key with a third of all rows is pre-aggregated before it is shuffled to a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partsflow.functions.dates import has_valid_interval
from partsflow.operators.joins import null_safe_join

# Sentinel for open-ended spans: later than any date, but small enough to avoid overflow.
OPEN_END = 2**40


def to_day_spans(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and the validity span in epoch days for each active row with a valid interval."""
    return df.filter(has_valid_interval()).selectExpr(
        *columns,
        "CAST(unix_date(valid_from) AS long) AS first",
        f"coalesce(unix_date(valid_to), {OPEN_END}) AS last",
    )


def span_bound_to_date(column: str) -> Column:
    """Convert a span bound from epoch days to a date, or to null if it is open-ended."""
    return F.expr(f"date_from_unix_date(CAST(nullif({column}, {OPEN_END}) AS int))")


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping and adjacent spans into maximal contiguous spans."""
    window = Window.partitionBy(*keys).orderBy("first")
    previous_max_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(*keys, "first")
        .agg(F.max("last").alias("last"))
        .withColumn(
            "_opens_at",
            F.when(F.col("first") <= previous_max_end + 1, None).otherwise(
                F.col("first")
            ),
        )
        .withColumn(
            "first",
            F.max("_opens_at").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*keys, "first")
        .agg(F.max("last").alias("last"))
    )


def find_overlapping_spans(
    spans: DataFrame, keys: Sequence[str], scopes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the distinct spans that overlap another row, using a sweep line to avoid a pairwise self-join.

    ``row_count`` is the number of rows with the same key and span. Each scope is a subset of ``keys``
    and adds a column counting, per row, the other overlapping rows with the same values for that subset.
    The first scope must be the widest, and determines which spans are returned.

    A span's overlaps are the rows that start at or before its end, minus those that end before its start.
    """
    endpoints = (
        spans.groupBy(*keys, "first", "last")
        .agg(F.count("*").alias("row_count"))
        .selectExpr("*", "stack(2, first, false, last, true) AS (point, closes)")
    )
    event_key = [*keys, "point", "closes"]
    events = endpoints.groupBy(*event_key).agg(
        F.expr("sum(IF(closes, 0, row_count)) AS opened"),
        F.expr("sum(IF(closes, row_count, 0)) AS closed"),
    )

    def running_sum(column: str, scope: Sequence[str]) -> Column:
        return F.sum(column).over(Window.partitionBy(*scope).orderBy("point", "closes"))

    widest_name, widest_scope = next(iter(scopes.items()))
    running_counts = (
        events.select(
            *event_key,
            (
                running_sum("opened", widest_scope)
                - running_sum("closed", widest_scope)
            ).alias("depth"),
            *[
                F.when(F.col("closes"), running_sum("opened", scope))
                .otherwise(-running_sum("closed", scope))
                .alias(name)
                for name, scope in scopes.items()
            ],
        )
        .withColumn("depth", F.max("depth").over(Window.partitionBy(*widest_scope)))
        .filter("depth > 1")
    )
    return (
        null_safe_join(endpoints, running_counts, event_key)
        .groupBy(*keys, "first", "last", "row_count")
        .agg(*[(F.sum(name) - 1).alias(name) for name in scopes])
        .filter(F.col(widest_name) > 0)
    )
