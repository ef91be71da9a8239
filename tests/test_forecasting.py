import re
import tracemalloc
from collections import defaultdict
from datetime import date
from itertools import product

import numpy as np
import pytest
from partsflow.operators import demand
from partsflow.queries import forecast, forecast_sql
from tests.comparison import assert_same_rows, connect
from tests.messy import month_end
from tests.tables import write_tables

AUTO_MODELS = {
    "auto_ets": forecast.forecast_auto_ets,
    "auto_arima": forecast.forecast_auto_arima,
}
TRAINABLE_MODELS = AUTO_MODELS | {"pooled": forecast.pooled_demand_model}

SEASONAL_PATTERN = np.array([3.0, 9, 4, 4, 20, 7, 1, 12, 5, 5, 8, 30])
NOISELESS_SERIES = {
    "zero": lambda month: 0.0 * month,
    "constant": lambda month: 7.3 + 0 * month,
    "rising": lambda month: 5 + 2.0 * month,
    "falling": lambda month: 180 - 3.0 * month,
    "huge": lambda month: 1e300 + 1e298 * month,
    "repeating": lambda month: SEASONAL_PATTERN[month % 12],
    "once a year": lambda month: 5.0 * (month % 12 == 3),
}


def make_history_rows(series_id: str, values, first_month: int = 0) -> list[tuple]:
    return [
        (series_id, month_end(first_month + offset), float(value))
        for offset, value in enumerate(values)
    ]


def smape(pairs) -> float:
    return float(
        np.mean([2 * abs(y - y_hat) / (abs(y) + abs(y_hat) or 1) for y, y_hat in pairs])
    )


def load_gap_filled_demand(folder: str) -> dict[str, dict[date, float]]:
    series = defaultdict(dict)
    for series_id, day, value, _ in (
        connect(folder).sql(forecast_sql.RESAMPLE_MONTHLY).fetchall()
    ):
        series[series_id][day] = value
    return series


def compute_backtest_errors(predictions: list, actuals: dict) -> dict[str, float]:
    pairs_by_series = defaultdict(list)
    for row in predictions:
        if row.ds in actuals[row.series_id]:
            pairs_by_series[row.series_id].append(
                (actuals[row.series_id][row.ds], row.y_hat)
            )
    return {series_id: smape(pairs) for series_id, pairs in pairs_by_series.items()}


@pytest.fixture(scope="module")
def messy_forecasts(spark, messy_folder) -> dict[str, list]:
    return {
        model: query(spark, messy_folder).collect()
        for model, query in TRAINABLE_MODELS.items()
    }


@pytest.mark.parametrize("model", AUTO_MODELS)
def test_extrapolates_noiseless_series_exactly(spark, tmp_path, model):
    rows = [
        row
        for name, series_fn in NOISELESS_SERIES.items()
        for start in (0, 17, 24)
        for row in make_history_rows(
            f"{name}|{start}", series_fn(np.arange(start, 60)), start
        )
    ]
    predictions = AUTO_MODELS[model](
        spark, write_tables(tmp_path, {"demand_history": rows})
    ).collect()
    assert len(predictions) == len(NOISELESS_SERIES) * 3 * 24
    for row in predictions:
        series_fn = NOISELESS_SERIES[row.series_id.split("|")[0]]
        assert row.y_hat == pytest.approx(
            series_fn((row.ds.year - 2020) * 12 + row.ds.month - 1), rel=1e-12, abs=0
        ), row
        assert not row.used_fallback


@pytest.mark.parametrize("model", TRAINABLE_MODELS)
def test_models_beat_baseline_on_holdout_year(spark, medium_folder, model):
    actuals = load_gap_filled_demand(medium_folder)
    baseline = (
        connect(medium_folder).sql(forecast_sql.BACKTEST_SEASONAL_NAIVE).fetchall()
    )
    baseline_errors = {
        series_id: error
        for series_id, _, n_points, error in baseline
        if n_points == 12 and min(actuals[series_id].values()) > 0
    }
    errors = compute_backtest_errors(
        TRAINABLE_MODELS[model](spark, medium_folder).collect(), actuals
    )
    assert len(baseline_errors) >= 50
    assert np.mean(
        [errors[series_id] for series_id in baseline_errors]
    ) < 0.95 * np.mean(list(baseline_errors.values()))


@pytest.mark.parametrize("model", TRAINABLE_MODELS)
def test_backtests_do_not_leak_future_data(
    spark, tmp_path, messy, messy_forecasts, model
):
    cutoff = month_end(35)
    perturbed = [
        (series_id, day, 3 * y + 1 if day and day > cutoff else y)
        for series_id, day, y in messy["demand_history"]
    ]
    predictions = TRAINABLE_MODELS[model](
        spark, write_tables(tmp_path, {"demand_history": perturbed[::-1]})
    ).collect()
    backtests = [
        [row for row in rows if row.cutoff == cutoff.date()]
        for rows in (predictions, messy_forecasts[model])
    ]
    assert backtests[0]
    assert_same_rows(*backtests)


def test_pooled_model_forecasts_short_series(messy_folder, messy_forecasts):
    quality = connect(messy_folder).sql(forecast_sql.SERIES_QUALITY).fetchall()
    spans = {
        series_id: span
        for series_id, _, span, _, reason in quality
        if reason in (None, "too_short")
    }
    expected = [
        (series_id, span - holdout)
        for series_id, span in spans.items()
        for holdout in (0, 12)
        if span > holdout
    ]
    assert min(spans.values()) < 12
    assert_same_rows(
        [(row.series_id, row.history_months) for row in messy_forecasts["pooled"]],
        expected * 12,
    )
    assert all(0 <= row.y_hat < np.inf for row in messy_forecasts["pooled"])


def test_pooled_model_falls_back_to_mean_without_training_data(spark, tmp_path):
    folder = write_tables(
        tmp_path, {"demand_history": make_history_rows("new", [2, 4])}
    )
    assert_same_rows(
        forecast.pooled_demand_model(spark, folder).select("y_hat"), [(3.0,)] * 12
    )


def test_jobs_match_individual_model_results(spark, messy_folder, messy_forecasts):
    actuals = load_gap_filled_demand(messy_folder)
    conn = connect(messy_folder)
    folds = conn.sql(forecast_sql.BACKTEST_SEASONAL_NAIVE).fetchall()
    errors = {
        "seasonal_naive": {
            series_id: error
            for series_id, _, n_points, error in folds
            if n_points == 12
        }
    }
    baseline = conn.sql(forecast_sql.FORECAST_SEASONAL_NAIVE).fetchall()
    expected_forecasts = [
        (series_id, "seasonal_naive", day, value, False)
        for series_id, day, value in baseline
    ]
    for model in AUTO_MODELS:
        errors[model] = compute_backtest_errors(messy_forecasts[model], actuals)
        future_rows = [
            row
            for row in messy_forecasts[model]
            if row.ds not in actuals[row.series_id]
        ]
        expected_forecasts += [
            (row.series_id, model, row.ds, row.y_hat, row.used_fallback)
            for row in future_rows
        ]

    published = forecast.demand_forecast_job(spark, messy_folder).collect()
    assert_same_rows(published, expected_forecasts)
    assert published == sorted(published, key=lambda row: (row.series_id, row.ds))

    cutoff = month_end(35).date()
    expected_scores = [
        (series_id, model, cutoff, 12, error)
        for model in errors
        for series_id, error in errors[model].items()
    ]
    assert_same_rows(forecast.forecast_evaluation(spark, messy_folder), expected_scores)

    mean_errors = {
        model: float(np.mean(list(series_errors.values())))
        for model, series_errors in errors.items()
    }
    sorted_means = sorted(mean_errors.values())
    expected_ranking = [
        (model, len(errors[model]), mean, 1 + sorted_means.index(mean))
        for model, mean in mean_errors.items()
    ]
    assert_same_rows(forecast.compare_models(spark, messy_folder), expected_ranking)

    expected_best = [
        (
            series_id,
            day,
            model,
            value,
            errors[model][series_id],
            errors["seasonal_naive"][series_id],
        )
        for series_id, model, day, value, _ in expected_forecasts
        if model
        == min(
            errors,
            key=lambda candidate, series_id=series_id: round(
                errors[candidate][series_id], 9
            ),
        )
    ]
    assert_same_rows(forecast.best_model_forecast(spark, messy_folder), expected_best)


def simulate_arma(
    ar: list[float], ma: list[float], months: int, seed: int
) -> np.ndarray:
    values = np.zeros(months)
    shocks = np.random.default_rng(seed).normal(size=months)
    for month in range(max(len(ar), len(ma)), months):
        lag_terms = np.dot(ar[::-1], values[month - len(ar) : month]) + np.dot(
            ma[::-1], shocks[month - len(ma) : month]
        )
        values[month] = lag_terms + shocks[month]
    return values


def test_coherent_forecast_matches_weighted_least_squares_reconciliation(
    spark, tmp_path
):
    rng = np.random.default_rng(3)
    starts = {"A|NA": 0, "B|NA": 7, "C|x|NO": 12, "plain": 3, "D|": 0, "short|DE": 30}
    values = {
        series_id: rng.poisson(
            SEASONAL_PATTERN[np.arange(start, 48) % 12] * (1 + start)
        )
        for series_id, start in starts.items()
    }
    rows = [
        row
        for series_id, start in starts.items()
        for row in make_history_rows(series_id, values[series_id], start)
    ]
    actual = forecast.coherent_forecast(
        spark, write_tables(tmp_path / "series", {"demand_history": rows})
    ).collect()

    markets = {"A|NA": "NA", "B|NA": "NA", "C|x|NO": "NO", "plain": "", "D|": ""}
    hierarchy = defaultdict(list)
    for series_id, market in markets.items():
        for node in (
            ("series", market, series_id),
            ("market", market, None),
            ("total", None, None),
        ):
            hierarchy[node].append(series_id)
    node_totals = {
        node: sum(
            np.pad(values[series_id], (starts[series_id], 0)) for series_id in leaves
        )
        for node, leaves in hierarchy.items()
    }
    node_starts = {
        node: min(starts[series_id] for series_id in leaves)
        for node, leaves in hierarchy.items()
    }
    rows = [
        row
        for node, node_start in node_starts.items()
        for row in make_history_rows(
            str(node), node_totals[node][node_start:], node_start
        )
    ]
    base_forecasts = forecast.forecast_auto_ets(
        spark, write_tables(tmp_path / "nodes", {"demand_history": rows})
    )
    base_forecasts = {
        (row.series_id, row.ds): row.y_hat for row in base_forecasts.collect()
    }

    summing_matrix = np.array(
        [
            [series_id in leaves for series_id in markets]
            for leaves in hierarchy.values()
        ],
        float,
    )
    scale = np.sqrt([1 + node_totals[node][-12:].sum() for node in hierarchy])
    expected = []
    for month in range(48, 60):
        day = month_end(month).date()
        base = np.array([base_forecasts[str(node), day] for node in hierarchy])
        reconciled = (
            summing_matrix
            @ np.linalg.lstsq(summing_matrix / scale[:, None], base / scale)[0]
        )
        for (node, leaves), y_base, y_reconciled in zip(
            hierarchy.items(), base.tolist(), reconciled.tolist()
        ):
            expected.append(
                (
                    *node,
                    day,
                    len(leaves),
                    float(node_totals[node][month - 12]),
                    y_base,
                    y_reconciled,
                )
            )
    assert_same_rows(actual, expected)
