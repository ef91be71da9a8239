"""Join and repartitioning helpers for skewed data."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partsflow.sources.scratch import materialize

# Target input rows and output pairs per task for a single key in a many-to-many join.
TILE_ROWS = 100_000
TILE_PAIRS = 100_000

# Number of rows that one task can aggregate in memory.
ROWS_PER_TASK = 1_000_000

# The optimizer's default size estimate for a source without statistics.
_UNKNOWN_BYTES = 2**63 - 1


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes. It is very large if the size is unknown."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(rows: DataFrame, copies: int = 1) -> bool:
    """Whether so many copies of ``rows`` lie under the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        copies * estimated_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _shuffle_partitions(rows: DataFrame) -> int:
    return rows.sparkSession._jconf.numShufflePartitions()


def spread(rows: DataFrame, *columns: str, bytes_per_task: int = 2**20) -> DataFrame:
    """Repartition for compute-heavy work, where Spark's size-based partitioning would create too few tasks."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = (
        min(estimated_bytes(rows) // bytes_per_task, _shuffle_partitions(rows)) // cores
    )
    return rows.repartition(cores * max(tasks_per_core, 1), *columns)


def estimate_partition_count(*inputs: DataFrame, bytes_per_task: int) -> int | None:
    """Estimate a partition count from the source sizes of ``inputs``. Return None if they are small or unknown.

    Spark caps its own count at the session's shuffle partitions, so partitions grow with the input until they spill.
    """
    leaf_plans = [
        df._jdf.queryExecution().optimizedPlan().collectLeaves() for df in inputs
    ]
    total_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes()))
        for leaves in leaf_plans
        for i in range(leaves.size())
    )
    tasks = total_bytes // bytes_per_task
    return (
        tasks
        if total_bytes < _UNKNOWN_BYTES
        and tasks > inputs[0].sparkSession.sparkContext.defaultParallelism
        else None
    )


def repartition_by_columns(
    rows: DataFrame, tasks: int | None, *columns: str
) -> DataFrame:
    """Repartition by ``columns`` into ``tasks`` partitions, or let Spark choose the count if ``tasks`` is None."""
    return rows.repartition(tasks, *columns) if tasks else rows.repartition(*columns)


def repartition_by_row_count(rows: DataFrame, *columns: str) -> DataFrame:
    """Count the rows and repartition to limit partition size ahead of a high-cardinality aggregation.

    Otherwise Spark partially aggregates in the upstream tasks and sizes the downstream ones by compressed bytes.
    """
    tasks = rows.count() // ROWS_PER_TASK
    if tasks < rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(*columns)
    return rows.repartition(max(tasks, _shuffle_partitions(rows)), *columns)


@contextmanager
def held_by_key(rows: DataFrame, *keys: str) -> Iterator[DataFrame]:
    """Repartition and cache ``rows`` for repeated joins on ``keys``, unpersisting on exit. Small inputs are yielded as is."""
    if is_small(rows):
        yield rows
        return
    cached = rows.repartition(_shuffle_partitions(rows), *keys).persist()
    try:
        yield cached
    finally:
        cached.unpersist()


def with_hash_join_hint(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on ``lookup`` (one row per key) to avoid sorting the much larger side.

    No hint is added if ``lookup`` is small enough to broadcast.
    """
    return lookup if is_small(lookup) else lookup.hint("shuffle_hash")


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    Also use this join when ``right`` was grouped by ``keys`` and ``left`` may have a hot key.
    Adaptive query execution (AQE) only splits a skewed partition if both sides come directly from a
    shuffle. A regular join would reuse the aggregation's partitioning and prevent that; null-safe keys
    force a new shuffle. For the same reason, avoid two consecutive null-safe joins on the same keys.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    if where is not None:
        condition &= where
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def with_exists_flag(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether the row's keys exist in ``other``."""
    existing_keys = other.select(*keys).distinct().withColumn(flag_column, F.lit(True))
    return null_safe_join(rows, existing_keys, keys, "left").withColumn(
        flag_column, F.isnotnull(flag_column)
    )


def compare_key_presence(
    left: DataFrame, right: DataFrame, keys: Sequence[str], deal_by: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct key from either side with ``in_left`` and ``in_right`` flags, using a single shuffle.

    For arbitrarily large inputs, pass a subset of the keys as ``deal_by`` to repartition on them first.
    See :func:`repartition_by_row_count`.
    """
    tagged = left.select(*keys, F.lit(True).alias("is_left")).union(
        right.select(*keys, F.lit(False))
    )
    if deal_by:
        tagged = repartition_by_row_count(tagged, *deal_by)
    return tagged.groupBy(*keys).agg(
        F.expr("bool_or(is_left) AS in_left"),
        F.expr("bool_or(NOT is_left) AS in_right"),
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_rows: int = TILE_ROWS,
    tile_pairs: int = TILE_PAIRS,
    min_tasks: int = 1,
) -> DataFrame:
    """Run a many-to-many inner join, salting both sides to distribute hot keys across tasks.

    AQE detects skew from input size, so it misses keys that are skewed by join fan-out. This join
    counts rows per key on both sides and splits each hot key into salt buckets on each side. Every
    pair of buckets (a tile) becomes a separate join key. The partition count is fixed because Spark
    would otherwise coalesce the small partitions again.
    """

    def get_bucket_count(side: str, other_side: str) -> Column:
        bucket_size = f"least({tile_rows}, greatest({math.isqrt(tile_pairs)}, {tile_pairs} / greatest({other_side}_rows, 1)))"
        return F.expr(
            f"greatest(1L, bigint(ceil({side}_rows / {bucket_size}))) AS {side}_slices"
        )

    hot_keys = materialize(
        left.select(*keys, F.lit(True).alias("is_left"))
        .union(right.select(*keys, F.lit(False)))
        .dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            F.expr("count_if(is_left) AS left_rows"),
            F.expr("count_if(NOT is_left) AS right_rows"),
        )
        .select(
            *keys, get_bucket_count("left", "right"), get_bucket_count("right", "left")
        )
        .filter("left_slices > 1 OR right_slices > 1")
    )
    if is_small(hot_keys):
        hot_keys = F.broadcast(hot_keys)
    salt_columns = ["left_slice", "right_slice"]
    tasks = max(
        _shuffle_partitions(left),
        left.sparkSession.sparkContext.defaultParallelism,
        min_tasks,
    )

    def add_salt(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = F.pmod(F.xxhash64(*rows.columns), F.coalesce(f"{side}_slices", F.lit(1)))
        other_salts = F.expr(
            f"explode(sequence(0, coalesce({other_side}_slices, 1) - 1)) AS {other_side}_slice"
        )
        return (
            rows.join(hot_keys, list(keys), "left")
            .select(*rows.columns, salt.alias(f"{side}_slice"), other_salts)
            .repartition(tasks, *keys, *salt_columns)
        )

    return (
        add_salt(left, "left", "right")
        .join(add_salt(right, "right", "left"), [*keys, *salt_columns])
        .drop(*salt_columns)
    )
