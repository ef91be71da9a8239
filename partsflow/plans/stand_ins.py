"""Placeholder rules and rates for a deployment's real parts and vehicles, used until its own are available."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.operators.joins import null_safe_join
from partsflow.operators.ordering import with_window_columns
from partsflow.sources import demo

MAX_MARKETS = 1000

_BUILD_COLUMNS = ["model_type", "bm_type", "br_type"]


def generate_placeholder_rules(parts: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Generate one all-market rule per part row, with no required options and a build chosen by part number hash."""
    builds = (
        vehicles.select(*_BUILD_COLUMNS).dropna().distinct().withColumn("one", F.lit(1))
    )
    indexed_builds = with_window_columns(
        builds, [], _BUILD_COLUMNS, running_sum={"build": "one"}
    )
    rules = demo.generate_rules(parts).withColumns(
        {
            "market_code": F.lit(None).cast("string"),
            "required_options": F.array().cast("array<string>"),
        }
    )
    keyed_rules = rules.drop(*_BUILD_COLUMNS).withColumn(
        "build", F.pmod(F.xxhash64("part_number"), max(builds.count(), 1)) + 1
    )
    return null_safe_join(keyed_rules, indexed_builds, ["build"]).select(*rules.columns)


def generate_placeholder_rates(parts: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Generate identical rate bands per part row and market. Raise if the market count exceeds ``MAX_MARKETS``."""
    markets = vehicles.select("market_code").dropna().distinct().head(MAX_MARKETS + 1)
    if len(markets) > MAX_MARKETS:
        raise ValueError(f"The vehicles have more than {MAX_MARKETS} market codes")
    return demo.generate_rate_grid(parts, sorted(row.market_code for row in markets))
