"""Approximate aggregations using fixed-size sketches that are built per partition and then merged."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.operators.market import MARKET_PART
from partsflow.operators.market_reports import rollup_level

# 2**13 registers: at most about 4 KB per sketch, for a standard error near 1.2%.
VEHICLE_SKETCH_BITS = 13

QUANTILE_LEVELS = (10, 25, 50, 75, 90, 99)

# Market is a low-cardinality key, so sketches from a large scan are pre-merged in this many buckets.
SKETCH_MERGE_BUCKETS = 256


def build_vehicle_sketches(eligible: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the VINs per market and part. Duplicate rows do not affect the result."""
    return eligible.groupBy(*MARKET_PART).agg(
        # Sketches ignore empty strings, so hash the VIN to count an empty one too.
        F.hll_sketch_agg(F.xxhash64("vin"), VEHICLE_SKETCH_BITS).alias("vin_sketch")
    )


def estimate_distinct_vehicles(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vehicles per market and part, per market, per part and overall, using only the sketches."""
    rollups = sketches.groupingSets(
        [["market_code"], ["part_number"], []], *MARKET_PART
    ).agg(F.hll_union_agg("vin_sketch").alias("vin_sketch"))
    return sketches.unionByName(rollups).select(
        rollup_level(),
        *MARKET_PART,
        F.hll_sketch_estimate("vin_sketch").alias("approx_vehicle_count"),
    )


def estimate_share_quantiles(
    metrics: DataFrame, levels: Sequence[int] = QUANTILE_LEVELS, accuracy: int = 1_000
) -> DataFrame:
    """Estimate captured share percentiles across each market's parts, with a relative rank error of 1/``accuracy``."""
    fractions = [level / 100 for level in levels]
    return (
        metrics.filter("captured_market_share_pct IS NOT NULL")
        .groupBy("market_code")
        .agg(
            F.count("*").alias("part_count"),
            F.percentile_approx("captured_market_share_pct", fractions, accuracy).alias(
                "shares"
            ),
        )
        .select("*", F.posexplode("shares").alias("position", "share_pct"))
        .select(
            "market_code",
            F.get(F.lit(list(levels)), "position").alias("level_pct"),
            "part_count",
            "share_pct",
        )
    )


def find_frequent_parts(
    sales: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find the parts with at least ``min_share`` of a market's sales lines in a single pass.

    Counts come from a frequent-items sketch and are off by at most ``max_error`` of the market's
    lines. The threshold is lowered by that amount to avoid false negatives.
    """
    threshold = min_share - max_error
    top_k = math.ceil(1 / (threshold - max_error))
    # A sketch that tracks n items has a count error below 3.5 / n of its row count.
    max_items_tracked = math.ceil(3.5 / max_error)
    return (
        sales.dropna(subset=list(MARKET_PART))
        .withColumn("merge_group", F.spark_partition_id() % SKETCH_MERGE_BUCKETS)
        .groupBy("market_code", "merge_group")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr(
                f"approx_top_k_accumulate(part_number, {max_items_tracked}) AS sketch"
            ),
        )
        .groupBy("market_code")
        .agg(
            F.expr("sum(line_count) AS market_lines"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .withColumn("top", F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        .selectExpr(
            "market_code", "inline(top) AS (part_number, approx_lines)", "market_lines"
        )
        .filter(F.col("approx_lines") >= threshold * F.col("market_lines"))
    )
