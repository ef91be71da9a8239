"""Aggregate sales lines into monthly demand and build validated, gap-filled time series.

Each *series* is one row: ``series_id``, ``first_month``, ``last_month`` and ``demand``, an array
with one value per month. History is aggregated by month before it is collected, so array length
depends on the date range rather than the input row count, and downstream steps need no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partsflow.functions.dates import (
    month_end,
    months_since_epoch,
    utc_date,
    utc_midnight,
)
from partsflow.functions.measures import array_mean, array_sum, is_finite
from partsflow.sources.schemas import require_columns

# Thresholds from Syntetos, Boylan and Croston (2005), "On the categorization of demand patterns".
INTERMITTENT_INTERVAL = 1.32
ERRATIC_CV2 = 0.49

# Tolerances for floating-point rounding error.
COMPARISON_DECIMALS = 9
NEGLIGIBLE_CV2 = 1e-12


@dataclass(frozen=True)
class ForecastSettings:
    """Forecast and backtest configuration. All durations are in months."""

    horizon: int = 12
    season: int = 12
    backtest: int = 12
    stride: int = 3
    train_predict_ratio: int = 2

    def __post_init__(self):
        if min(vars(self).values()) < 1:
            raise ValueError(f"Every setting must be at least 1: {self}")
        if self.train_predict_ratio * self.horizon < self.season:
            raise ValueError(f"Training must cover at least one season: {self}")

    @property
    def min_months(self) -> int:
        """Minimum series length required for both training and backtesting."""
        return self.train_predict_ratio * self.horizon + self.backtest

    @property
    def rolling_folds(self) -> list[int]:
        """Holdout length in months for each fold of a rolling backtest."""
        return list(range(self.backtest, 0, -self.stride))

    @property
    def full_folds(self) -> list[int]:
        """Holdout lengths that cover a full horizon, falling back to the longest holdout."""
        return [
            holdout for holdout in self.rolling_folds if holdout >= self.horizon
        ] or [self.backtest]


DEFAULT_SETTINGS = ForecastSettings()


def filter_complete_sales(sales: DataFrame) -> DataFrame:
    """Keep sales lines with a non-null part, market, date and quantity."""
    return sales.filter(
        "part_number IS NOT NULL AND market_code IS NOT NULL AND sale_date IS NOT NULL AND sold_qty IS NOT NULL"
    )


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Return net ``sold_qty`` per part, market and ``month_end``."""
    month = F.last_day("sale_date").alias("month_end")
    return (
        filter_complete_sales(sales)
        .groupBy("part_number", "market_code", month)
        .agg(F.sum("sold_qty").alias("sold_qty"))
    )


def monthly_demand(
    sales: DataFrame, keys: Sequence[str] = ("part_number", "market_code")
) -> DataFrame:
    """Aggregate batch or streaming sales lines into monthly demand history, with a ``line_count`` per month."""
    return (
        filter_complete_sales(sales)
        .groupBy(
            F.concat_ws("|", *keys).alias("series_id"),
            utc_midnight(F.last_day("sale_date")).alias("ds"),
        )
        .agg(F.sum("sold_qty").alias("y_demand"), F.count("*").alias("line_count"))
    )


def build_series(
    history: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build each series from its first month through the latest month in ``history``.

    ``reason`` holds the rejection reason, or null for a valid series. Months without a valid value
    are null in ``observed`` and 0 in ``demand``.
    """
    require_columns(history, "demand_history")
    finite_demand = F.when(is_finite("y_demand"), F.col("y_demand"))
    observations = history.select(
        "series_id", utc_date("ds").alias("day"), finite_demand.alias("y")
    )
    monthly_stats = observations.groupBy(
        "series_id", months_since_epoch("day").alias("month")
    ).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(y) AS value_count"),
        F.expr("bool_or(day <> last_day(day)) AS off_month_end"),
        F.expr("min(y) AS lowest"),
        F.expr("sum(y) AS y"),
    )
    series = monthly_stats.groupBy("series_id").agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr("min(month) AS first_month"),
        F.expr(
            "sort_array(collect_list(struct(month, y)) FILTER (WHERE month IS NOT NULL)) AS points"
        ),
        F.expr("""CASE WHEN bool_or(month IS NULL) THEN 'null_date'
                    WHEN bool_or(off_month_end) THEN 'off_month_end'
                    WHEN bool_or(row_count > 1) THEN 'repeated_month'
                    WHEN bool_or(value_count < row_count) THEN 'missing_value'
                    WHEN min(lowest) < 0 THEN 'negative_value' END AS fault"""),
    )
    gap_months = "coalesce(get(points, at + 1).month, last_month + 1) - point.month - 1"
    return (
        series.withColumn(
            "last_month",
            history.select(months_since_epoch(utc_date(F.max("ds")))).scalar(),
        )
        .withColumn("span_months", F.expr("last_month - first_month + 1"))
        .selectExpr(
            "series_id",
            "row_count",
            "first_month",
            "last_month",
            "span_months",
            f"coalesce(fault, IF(span_months < {settings.min_months}, 'too_short', NULL)) AS reason",
            f"flatten(transform(points, (point, at) -> array(point.y) || array_repeat(double(NULL), {gap_months})))"
            " AS observed",
        )
        .withColumn("demand", F.expr("transform(observed, y -> coalesce(y, 0D))"))
    )


def filter_accepted_series(series: DataFrame) -> DataFrame:
    """Keep the series from :func:`build_series` that passed validation and can be forecast."""
    return series.filter("reason IS NULL").select(
        "series_id", "first_month", "last_month", "demand"
    )


def series_quality(series: DataFrame) -> DataFrame:
    return series.selectExpr(
        "series_id", "row_count", "span_months", "reason IS NULL AS accepted", "reason"
    )


def resample_monthly(series: DataFrame, fill_value: float = 0.0) -> DataFrame:
    """Explode the output of :func:`build_series` into one row per series and month end."""
    return series.selectExpr(
        "series_id", "first_month", "posexplode(observed) AS (offset, y)"
    ).select(
        "series_id",
        month_end(F.expr("first_month + offset")).alias("ds"),
        F.coalesce("y", F.lit(float(fill_value))).alias("y_demand"),
        F.isnull("y").alias("is_filled"),
    )


def split_train_test(
    series: DataFrame, holdout_months: Sequence[int] | Column, horizon: int
) -> DataFrame:
    """Split each series into training ``history`` and test ``actuals``, once per value in ``holdout_months``.

    Models only receive ``history``, which prevents data after ``cutoff_month`` from leaking into a backtest.
    """
    holdout_array = (
        holdout_months
        if isinstance(holdout_months, Column)
        else F.lit(list(holdout_months))
    )
    return (
        series.withColumn("held_out", F.explode(holdout_array))
        .filter("held_out <= last_month - first_month")
        .withColumns(
            {
                "cutoff_month": F.expr("last_month - held_out"),
                "history": F.expr("slice(demand, 1, size(demand) - held_out)"),
                "actuals": F.expr(
                    f"slice(demand, size(demand) - held_out + 1, {horizon})"
                ),
            }
        )
        .drop("demand", "last_month")
    )


def backtest_folds(
    series: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize the expanding training window and the test window of each rolling backtest fold."""
    return split_train_test(series, settings.rolling_folds, settings.horizon).select(
        "series_id",
        month_end("cutoff_month").alias("cutoff"),
        month_end("first_month").alias("train_start"),
        F.size("history").alias("train_months"),
        F.size("actuals").alias("test_months"),
        array_sum("history").alias("train_qty"),
        array_sum("actuals").alias("test_qty"),
        (F.size("actuals") == settings.horizon).alias("is_full"),
    )


def classify_demand_patterns(series: DataFrame) -> DataFrame:
    """Add a ``pattern`` based on the average demand interval and the squared coefficient of variation of demand sizes."""
    cv2 = array_mean(F.expr("transform(sizes, size -> pow(size / mean_size - 1, 2))"))
    is_intermittent = (
        f"round(mean_interval, {COMPARISON_DECIMALS}) >= {INTERMITTENT_INTERVAL}D"
    )
    is_erratic = f"round(size_cv2, {COMPARISON_DECIMALS}) >= {ERRATIC_CV2}D"
    return (
        series.withColumn("sizes", F.expr("filter(demand, y -> y > 0)"))
        .withColumn("mean_size", array_mean("sizes"))
        .withColumn("cv2", F.when(F.isnotnull("mean_size"), cv2))
        .selectExpr(
            *series.columns,
            "size(demand) AS month_count",
            "size(sizes) AS demand_months",
            "try_divide(size(demand), size(sizes)) AS mean_interval",
            f"IF(cv2 < {NEGLIGIBLE_CV2}, 0D, cv2) AS size_cv2",
        )
        .selectExpr(
            "*",
            f"""CASE WHEN demand_months = 0 THEN 'no_demand'
                     WHEN {is_intermittent} THEN IF({is_erratic}, 'lumpy', 'intermittent')
                     ELSE IF({is_erratic}, 'erratic', 'smooth') END AS pattern""",
        )
    )
