"""Skew-resistant ordering operations that avoid sorting all rows of a key in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partsflow.operators.joins import null_safe_join
from partsflow.sources.scratch import materialize


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order_by`` (ascending, nulls first), plus any extra ``aggregates``.

    Uses an aggregation instead of a window so that each task partially aggregates before the shuffle.
    """
    value_columns = [column for column in df.columns if column not in keys]
    last_row = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_last")
    grouped = df.groupBy(*keys).agg(last_row, *aggregates)
    return grouped.select(*keys, "_last.*", *grouped.columns[len(keys) + 1 :])


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    running_sum: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ``lag``, ``lead`` and running sum columns per key, scaling to heavily skewed keys.

    Each mapping is from output column to source column. ``order_by`` must be unique within a key.
    Rows are range-partitioned and the windows are evaluated within each partition. The few keys
    that span multiple partitions are then corrected using one summary row per key and partition.
    """
    previous = previous or {}
    following = following or {}
    running_sum = running_sum or {}
    # Range boundaries are sampled, so materialize to give both uses below the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    local_window = Window.partitionBy(*keys, "_range").orderBy(*order_by)
    cross_partition_window = Window.partitionBy(*keys).orderBy("_range")
    sort_key = F.struct(*order_by)

    local_exprs = {}
    carryover_exprs = {}
    final_exprs = {}
    for column_map, offset_fn, boundary_agg in (
        (previous, F.lag, F.max_by),
        (following, F.lead, F.min_by),
    ):
        for name, source in column_map.items():
            # Wrap in a struct to distinguish an adjacent row with a null value from no adjacent row.
            value = F.struct(source)
            local_exprs[name] = offset_fn(value).over(local_window)
            carryover_exprs[name] = offset_fn(boundary_agg(value, sort_key)).over(
                cross_partition_window
            )
            final_exprs[name] = F.coalesce(name, f"_carried_{name}")[source]
    for name, source in running_sum.items():
        local_exprs[name] = F.sum(source).over(local_window)
        carryover_exprs[name] = F.sum(F.sum(source)).over(
            cross_partition_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        final_exprs[name] = F.col(name) + F.coalesce(f"_carried_{name}", F.lit(0))

    carryovers = (
        partitioned.groupBy(*keys, "_range")
        .agg(
            F.count("_range").over(Window.partitionBy(*keys)).alias("_ranges"),
            *[
                value.alias(f"_carried_{name}")
                for name, value in carryover_exprs.items()
            ],
        )
        .filter("_ranges > 1")
    )
    joined = null_safe_join(
        partitioned.withColumns(local_exprs), carryovers, [*keys, "_range"], "left"
    )
    return joined.select(
        *df.columns, *[value.alias(name) for name, value in final_exprs.items()]
    )
