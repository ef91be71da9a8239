"""Hierarchical forecast reconciliation across the series, market and total levels.

Each node is forecast independently, then the base forecasts are made coherent by weighted least squares
(Hyndman, Lee and Wang, 2016). The tree structure avoids matrix operations: a bottom-up pass pools the
estimates, and a top-down pass distributes the remaining adjustments.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.functions.measures import array_sum
from partsflow.operators.demand import DEFAULT_SETTINGS, ForecastSettings
from partsflow.operators.forecasting import Model, forecast_months, run_models
from partsflow.operators.joins import null_safe_join
from partsflow.sources.scratch import materialize

NODE = ("rollup_level", "market_code", "series_id")


def aggregate_hierarchy(series: DataFrame) -> DataFrame:
    """Return the series along with their market and total rollups, each with a ``series_count``.

    The market code is the last pipe-delimited field of ``series_id``, or an empty string if it has no pipe.
    """
    leaves = series.selectExpr(
        "'series' AS rollup_level",
        "IF(contains(series_id, '|'), substring_index(series_id, '|', -1), '') AS market_code",
        "*",
        "1L AS series_count",
    )
    monthly_values = leaves.selectExpr(
        "market_code", "first_month", "posexplode(demand) AS (offset, y)"
    )
    monthly_values = monthly_values.withColumn("month", F.expr("first_month + offset"))
    rollups = (
        monthly_values.groupingSets(
            [["market_code", "month"], ["month"]], "market_code", "month"
        )
        .agg(F.expr("sum(y) AS y"), F.expr("count(*) AS series_count"))
        .groupBy("market_code")
        .agg(
            F.expr("IF(market_code IS NULL, 'total', 'market') AS rollup_level"),
            F.expr("min(month) AS first_month"),
            F.expr("max(month) AS last_month"),
            F.expr("sort_array(collect_list(struct(month, y))).y AS demand"),
            F.expr("max(series_count) AS series_count"),
        )
    )
    return leaves.unionByName(rollups, allowMissingColumns=True)


def base_forecasts(
    nodes: DataFrame, model: Model, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return ``base_y_hat``, ``last_year_qty`` and a volume-based ``variance`` per node and forecast month."""
    nodes = materialize(nodes.withColumn("node_id", F.to_json(F.struct(*NODE))))
    histories = nodes.selectExpr(
        "node_id AS series_id", "first_month", "last_month", "demand"
    )
    predictions = run_models(histories, [0], {"base": model}, settings)
    last_year_demand = F.slice("demand", -settings.season, settings.season)
    node_attributes = nodes.select(
        "node_id", *NODE, "series_count", last_year_demand.alias("last_year")
    )
    forecasts = node_attributes.join(
        predictions.selectExpr("series_id AS node_id", "cutoff_month", "y_hat"),
        "node_id",
    )
    y_hat_with_last_year = F.expr(
        "transform(y_hat, (y, step) -> struct(last_year[step % size(last_year)] AS before, y))"
    )
    return forecast_months(forecasts.withColumn("y_hat", y_hat_with_last_year)).select(
        *NODE,
        "ds",
        "series_count",
        F.col("y_hat.before").alias("last_year_qty"),
        F.col("y_hat.y").alias("base_y_hat"),
        (1 + array_sum("last_year")).alias("variance"),
    )


def reconcile(forecasts: DataFrame) -> DataFrame:
    """Add the coherent ``y_hat`` that minimizes the sum of ``(y_hat - base_y_hat)^2 / variance`` in each month."""
    series, markets, total = (
        forecasts.filter(F.col("rollup_level") == level)
        for level in ("series", "market", "total")
    )
    child_totals = series.groupBy("market_code", "ds").agg(
        F.expr("sum(base_y_hat) AS below"), F.expr("sum(variance) AS below_variance")
    )
    markets = markets.join(child_totals, ["market_code", "ds"]).selectExpr(
        "*",
        "below_variance / (below_variance + variance) AS trust",
        "below + trust * (base_y_hat - below) AS pooled",
        "trust * variance AS pooled_variance",
    )
    child_totals = markets.groupBy("ds").agg(
        F.expr("sum(pooled) AS below"), F.expr("sum(pooled_variance) AS below_variance")
    )

    # Distribute each node's adjustment among its children in proportion to their variance.
    total = total.join(child_totals, "ds").selectExpr(
        "*",
        "(base_y_hat - below) / (below_variance + variance) AS shift",
        "below + shift * below_variance AS y_hat",
    )
    markets = null_safe_join(markets, total.select("ds", "shift"), ["ds"])
    markets = markets.withColumn("y_hat", F.expr("pooled + shift * pooled_variance"))
    adjustments = markets.selectExpr(
        "market_code", "ds", "(y_hat - below) / below_variance AS shift"
    )
    series = null_safe_join(series, adjustments, ["market_code", "ds"]).withColumn(
        "y_hat", F.expr("base_y_hat + shift * variance")
    )
    columns = [*forecasts.drop("variance").columns, "y_hat"]
    return (
        series.select(*columns)
        .union(markets.select(*columns))
        .union(total.select(*columns))
    )
