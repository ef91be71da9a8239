"""Pooled linear demand model, trained across all series so that it can also forecast very short ones.

The model uses each series' mean over the last season as a baseline and predicts the residual. Every
historical horizon of every series is a training example. Spark aggregates these into the normal equations
of a ridge regression, whose size depends only on the number of features.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partsflow.functions.dates import month_end
from partsflow.functions.measures import array_mean
from partsflow.operators.demand import (
    DEFAULT_SETTINGS,
    ForecastSettings,
    split_train_test,
)
from partsflow.sources.scratch import materialize

# Each feature is a demand quantity and defaults to 0 when the history is too short to compute it.
#   level, recent, long_run: mean over the last season, the last few months and the full history
#   level_before, recent_before: level and recent, lagged by one season
#   swing: the target month's deviation from the level, averaged over the last two seasons
#   neighbours: mean of the two months adjacent to the target month in the last season
#   steadiness: seasonal autocorrelation between the last two seasons, clipped to [0, 1]
FEATURES = {
    "level": "level",
    "long_run_gap": "long_run - level",
    "recent_gap": "(recent - level) * (1 - coalesce(steadiness, 0))",
    "yearly_growth": "level - level_before",
    "recent_growth": "(recent - recent_before) * steadiness",
    "season": "swing",
    "steady_season": "swing * steadiness",
    "smoothed_season": "neighbours - level",
}

# L2 regularization strength, in units of training examples. Shrinks forecasts towards the baseline.
RIDGE = 10.0

# Floor on the spread, which prevents near-constant series from getting unbounded sample weights.
MIN_RELATIVE_SPREAD = 0.1

RECENT_MONTHS = 3


def pooled_forecast(
    series: DataFrame,
    holdout_months: Sequence[int],
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Forecast with one model per holdout length, each trained only on the months before its holdout."""
    series = materialize(
        series.select("series_id", "first_month", "last_month", "demand")
    )
    weights_by_holdout = _fit_weights(series, holdout_months, settings)
    predicted_residual = F.coalesce(
        *[
            F.when(
                F.col("held_out") == months,
                sum(weight * F.col(name) for name, weight in weights.items()),
            )
            for months, weights in weights_by_holdout.items()
        ],
        F.lit(0.0),
    )
    return _build_features(
        split_train_test(series, holdout_months, settings.horizon), settings
    ).select(
        "series_id",
        month_end("cutoff_month").alias("cutoff"),
        month_end(F.expr("cutoff_month + step + 1")).alias("ds"),
        "history_months",
        (
            F.greatest(F.col("level") + predicted_residual, F.lit(0.0)) * F.col("unit")
        ).alias("y_hat"),
    )


def _fit_weights(
    series: DataFrame, holdout_months: Sequence[int], settings: ForecastSettings
) -> dict[int, dict[str, float]]:
    """Fit ridge regression weights for each holdout length that leaves any training data."""
    horizon = settings.horizon
    training_offsets = F.expr(
        f"sequence(model + {horizon}, model + {horizon} + size(demand), {horizon})"
    )
    splits = split_train_test(
        series.withColumn("model", F.explode(F.lit(list(holdout_months)))),
        training_offsets,
        horizon,
    )
    terms = [*FEATURES, "(actual - level)"]
    gram_sql = ", ".join(
        f"sum({left} * {right} * weight)"
        for left, right in combinations_with_replacement(terms, 2)
    )
    # Scale errors by each series' spread and downweight outliers far beyond it.
    sample_weight = F.expr("1 / (spread * greatest(spread, abs(actual - level) / 3))")
    training_data = _build_features(splits, settings).withColumn(
        "weight", F.when(F.col("spread") > 0, sample_weight).otherwise(0.0)
    )

    weights_by_holdout = {}
    for months, upper_triangle in (
        training_data.groupBy("model").agg(F.expr(f"array({gram_sql})")).collect()
    ):
        gram = np.zeros((len(terms), len(terms)))
        gram[np.triu_indices(len(terms))] = upper_triangle
        gram += np.triu(gram, 1).T
        weights = np.linalg.solve(
            gram[:-1, :-1] + RIDGE * np.eye(len(FEATURES)), gram[:-1, -1]
        )
        weights_by_holdout[months] = dict(zip(FEATURES, weights.tolist()))
    return weights_by_holdout


def _build_features(splits: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Build the features and ``actual`` (0 if unknown) for each forecast ``step``, scaled by the series' ``unit``."""
    season = settings.season

    def slice_history(months: int, lag: int = 0) -> Column:
        return F.expr(f"slice(newest_first, {lag + 1}, {months})")

    def lag_sql(months_back: str) -> str:
        return f"get(newest_first, {months_back})"

    def mean_product(left: Column, right: Column) -> Column:
        return array_mean(F.zip_with(left, right, lambda a, b: a * b))

    series_stats = (
        splits.withColumn("unit", F.array_max("history"))
        .withColumn(
            "newest_first",
            F.expr(
                "transform(reverse(history), y -> coalesce(try_divide(y, unit), 0D))"
            ),
        )
        .withColumns(
            {
                "level": array_mean(slice_history(season)),
                "level_before": array_mean(slice_history(season, lag=season)),
                "recent": array_mean(slice_history(RECENT_MONTHS)),
                "recent_before": array_mean(slice_history(RECENT_MONTHS, lag=season)),
                "long_run": array_mean("newest_first"),
                "square": mean_product(slice_history(season), slice_history(season)),
                "echo": mean_product(
                    slice_history(season), slice_history(season, lag=season)
                ),
            }
        )
        .withColumn("variance", F.expr("greatest(square - level * level, 0D)"))
        .withColumn(
            "correlation", F.expr("(echo - level * level_before) / (variance + 1e-9)")
        )
        .selectExpr(
            "*",
            f"sqrt(variance + pow({MIN_RELATIVE_SPREAD} * long_run, 2)) AS spread",
            "IF(echo IS NULL, NULL, least(1D, greatest(0D, correlation))) AS steadiness",
            f"explode(sequence(0, {settings.horizon - 1})) AS step",
        )
    )
    seasonal_lag = f"{season - 1} - step % {season}"
    deviation = f"{lag_sql(seasonal_lag)} - level"
    prior_deviation = f"{lag_sql(f'{seasonal_lag} + {season}')} - level_before"
    return series_stats.selectExpr(
        "*",
        f"coalesce(({deviation} + {prior_deviation}) / 2, {deviation}) AS swing",
        f"({lag_sql(f'pmod({seasonal_lag} - 1, {season})')} + {lag_sql(f'pmod({seasonal_lag} + 1, {season})')}) / 2 AS neighbours",
    ).selectExpr(
        *splits.drop("history", "actuals").columns,
        "step",
        "unit",
        "spread",
        "size(history) AS history_months",
        "coalesce(try_divide(get(actuals, step), unit), 0D) AS actual",
        *[f"coalesce({formula}, 0D) AS {name}" for name, formula in FEATURES.items()],
    )
