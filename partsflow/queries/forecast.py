"""Queries for monthly demand preparation, model backtesting and forecasting."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from partsflow.operators import demand, forecasting, pooled
from partsflow.operators.demand import DEFAULT_SETTINGS
from partsflow.plans import forecast_job
from partsflow.sources.inputs import Sources
from partsflow.sources.scratch import materialize
from partsflow.sources.warehouse import Warehouse

# Holdout lengths: one year for model evaluation, and zero to forecast the next year.
BACKTEST_AND_FUTURE = (DEFAULT_SETTINGS.backtest, 0)


def _load_all_series(spark: SparkSession, folder: str) -> DataFrame:
    return demand.build_series(Sources.in_folder(spark, folder).history)


def _load_accepted_series(spark: SparkSession, folder: str) -> DataFrame:
    return demand.filter_accepted_series(_load_all_series(spark, folder))


def monthly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales records into monthly demand per part and market, and publish the result."""
    return forecast_job.publish_monthly_demand(
        Sources.in_folder(spark, folder).sales, Warehouse.scratch(spark)
    )


def series_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each series is valid for forecasting, with the rejection reason if not."""
    return demand.series_quality(_load_all_series(spark, folder))


def resample_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Resample every series to month-end frequency, filling missing months."""
    return demand.resample_monthly(_load_all_series(spark, folder))


def backtest_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training and test periods of each rolling backtest fold."""
    return demand.backtest_folds(_load_accepted_series(spark, folder))


def demand_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each series as smooth, erratic, intermittent or lumpy."""
    return demand.classify_demand_patterns(_load_accepted_series(spark, folder)).drop(
        "first_month", "last_month", "demand"
    )


def forecast_seasonal_naive(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the next year with the seasonal naive baseline, which repeats the last twelve months."""
    predictions = forecasting.run_models(
        _load_accepted_series(spark, folder), [0], ["seasonal_naive"]
    )
    return forecasting.forecast_months(predictions).select("series_id", "ds", "y_hat")


def backtest_seasonal_naive(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the sMAPE of the seasonal naive baseline at four rolling cutoffs."""
    series = _load_accepted_series(spark, folder)
    predictions = forecasting.run_models(
        series, DEFAULT_SETTINGS.rolling_folds, ["seasonal_naive"]
    )
    return forecasting.evaluate_smape(predictions).drop("model")


def _run_auto_forecast(spark: SparkSession, folder: str, model: str) -> DataFrame:
    predictions = forecasting.run_models(
        _load_accepted_series(spark, folder), BACKTEST_AND_FUTURE, [model]
    )
    monthly_forecasts = forecasting.forecast_months(predictions)
    return monthly_forecasts.select(
        "series_id", "cutoff", "ds", "y_hat", "model_form", "used_fallback"
    )


def forecast_auto_ets(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the holdout year and the next year with exponential smoothing."""
    return _run_auto_forecast(spark, folder, "auto_ets")


def forecast_auto_arima(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the holdout year and the next year with seasonal ARIMA."""
    return _run_auto_forecast(spark, folder, "auto_arima")


def forecast_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each model's error on each series' last twelve months."""
    return forecast_job.publish_evaluation(
        Sources.in_folder(spark, folder).history, Warehouse.scratch(spark)
    )


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the models by their mean error, and record the ranking as a run."""
    warehouse = Warehouse.scratch(spark)
    evaluation = forecast_job.publish_evaluation(
        Sources.in_folder(spark, folder).history, warehouse
    )
    return forecast_job.record_run(evaluation, warehouse, uuid.uuid4().hex)


def demand_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the forecast job on the demand history and return the published forecast."""
    warehouse = Warehouse.scratch(spark)
    warehouse.overwrite(
        forecast_job.HISTORY_TABLE, Sources.in_folder(spark, folder).history
    )
    return forecast_job.run_forecast_job(warehouse).forecast


def coherent_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a demand plan reconciled across the series, market and company levels."""
    warehouse = Warehouse.scratch(spark)
    warehouse.overwrite(
        forecast_job.HISTORY_TABLE, Sources.in_folder(spark, folder).history
    )
    return forecast_job.publish_demand_plan(warehouse)


def best_model_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each series using the model with the lowest backtest error for that series."""
    series = materialize(_load_accepted_series(spark, folder))
    return forecasting.best_model_forecast(
        forecasting.run_models(series, BACKTEST_AND_FUTURE)
    )


def sales_to_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a baseline forecast and its backtest error from sales records in one end-to-end run."""
    run = forecast_job.forecast_from_sales(
        Sources.in_folder(spark, folder).sales, Warehouse.scratch(spark)
    )
    return run.forecast.join(run.evaluation, ["series_id", "model"]).select(
        "series_id", "ds", "y_hat", "smape"
    )


def forecast_intermittent(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast intermittent and lumpy series with Croston's method."""
    return forecasting.forecast_intermittent(_load_accepted_series(spark, folder))


def forecast_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the baseline forecast with an 80% prediction interval."""
    return forecasting.forecast_intervals(_load_accepted_series(spark, folder))


def pooled_demand_model(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast all valid series with one pooled model, including those too short to fit individually."""
    valid_series = _load_all_series(spark, folder).filter(
        "reason IS NULL OR reason = 'too_short'"
    )
    return pooled.pooled_forecast(valid_series, BACKTEST_AND_FUTURE)
