"""Closed-form forecast queries in plain DuckDB SQL."""


def monthly_demand(sales: str = "commercial_sales") -> str:
    return f"""
        SELECT part_number || '|' || market_code AS series_id, timezone('UTC', last_day(sale_date)::TIMESTAMP) AS ds,
               sum(sold_qty) AS y_demand, count(*) AS line_count
        FROM {sales} WHERE series_id IS NOT NULL AND sale_date IS NOT NULL AND sold_qty IS NOT NULL GROUP BY ALL"""


def _build_series_ctes(history: str = "demand_history") -> str:
    """Return the WITH clause shared by the forecast queries.

    Defines ``quality`` (validation results), ``filled`` (gap-filled series), ``accepted`` (filled series that
    pass validation) and ``next_year`` (their seasonal naive forecast).
    """
    return f"""
    WITH RECURSIVE dated AS (SELECT series_id, timezone('UTC', ds)::DATE AS day, y_demand FROM {history}),
         latest AS (SELECT last_day(max(day)) AS last_month FROM dated),
         quality AS (
             SELECT series_id, count(*) AS row_count,
                    (date_diff('month', min(day), (FROM latest)) + 1)::INT AS span_months,
                    CASE WHEN count(day) < count(*) THEN 'null_date'
                         WHEN bool_or(day <> last_day(day)) THEN 'off_month_end'
                         WHEN count(DISTINCT day) < count(*) THEN 'repeated_month'
                         WHEN bool_or(y_demand IS NULL OR NOT isfinite(y_demand)) THEN 'missing_value'
                         WHEN bool_or(y_demand < 0) THEN 'negative_value'
                         WHEN date_diff('month', min(day), (FROM latest)) < 35 THEN 'too_short' END AS reason
             FROM dated GROUP BY series_id),
         calendar AS (
             SELECT series_id, last_day(unnest(generate_series(first_day, (FROM latest), INTERVAL 1 MONTH))) AS ds
             FROM (SELECT series_id, date_trunc('month', min(day)) AS first_day FROM dated GROUP BY ALL)),
         filled AS (
             SELECT series_id, ds, coalesce(total, 0) AS y_demand, total IS NULL AS is_filled
             FROM calendar LEFT JOIN (SELECT series_id, last_day(day) AS ds, sum(y_demand) AS total
                                      FROM dated WHERE isfinite(y_demand) GROUP BY ALL) USING (series_id, ds)),
         accepted AS (
             SELECT *, date_diff('month', ds, last_month) AS months_ago,
                    lag(y_demand, 12) OVER (PARTITION BY series_id ORDER BY ds) AS last_year
             FROM filled, latest WHERE series_id IN (SELECT series_id FROM quality WHERE reason IS NULL)),
         next_year AS (
             SELECT series_id, last_day(ds + INTERVAL 12 MONTH) AS ds, y_demand AS y_hat
             FROM accepted WHERE months_ago < 12)"""


_SERIES_CTES = _build_series_ctes()

_SMAPE_TERM = """CASE WHEN y_demand = 0 AND last_year = 0 THEN 0
                 ELSE 2 * abs(y_demand - last_year) / (abs(y_demand) + abs(last_year)) END"""

_FOLDS = """(SELECT *, last_day(last_month - to_months(held_out)) AS cutoff
             FROM (SELECT *, unnest([12, 9, 6, 3]) AS held_out FROM accepted))"""

_PATTERNS_CTE = """patterns AS (
    SELECT *, CASE WHEN demand_months = 0 THEN 'no_demand'
                   WHEN round(mean_interval, 9) < 1.32 AND round(size_cv2, 9) < 0.49 THEN 'smooth'
                   WHEN round(mean_interval, 9) < 1.32 THEN 'erratic'
                   WHEN round(size_cv2, 9) < 0.49 THEN 'intermittent' ELSE 'lumpy' END AS pattern
    FROM (SELECT series_id, count(*)::INT AS month_count, count(size)::INT AS demand_months,
                 count(*) / nullif(count(size), 0) AS mean_interval,
                 CASE WHEN var_pop(size) / avg(size) ^ 2 < 1e-12 THEN 0
                      ELSE var_pop(size) / avg(size) ^ 2 END AS size_cv2
          FROM (SELECT series_id, nullif(y_demand, 0) AS size FROM accepted) GROUP BY ALL))"""

MONTHLY_DEMAND = f"SELECT series_id, ds, y_demand FROM ({monthly_demand()})"

SERIES_QUALITY = f"""{_SERIES_CTES}
    SELECT series_id, row_count, span_months, reason IS NULL AS accepted, reason FROM quality"""

RESAMPLE_MONTHLY = f"{_SERIES_CTES} FROM filled"

BACKTEST_FOLDS = f"""{_SERIES_CTES}
    SELECT series_id, cutoff, min(ds) AS train_start, count(*) FILTER (ds <= cutoff)::INT AS train_months,
           count(*) FILTER (ds > cutoff)::INT AS test_months, sum(y_demand) FILTER (ds <= cutoff) AS train_qty,
           sum(y_demand) FILTER (ds > cutoff) AS test_qty, count(*) FILTER (ds > cutoff) = 12 AS is_full
    FROM {_FOLDS} GROUP BY ALL"""

FORECAST_SEASONAL_NAIVE = f"{_SERIES_CTES} FROM next_year"

BACKTEST_SEASONAL_NAIVE = f"""{_SERIES_CTES}
    SELECT series_id, cutoff, count(*)::INT AS n_points, avg({_SMAPE_TERM}) AS smape
    FROM {_FOLDS} WHERE ds > cutoff GROUP BY ALL"""

SALES_TO_FORECAST = f"""{_build_series_ctes(f"({MONTHLY_DEMAND})")}
    FROM next_year JOIN (SELECT series_id, avg({_SMAPE_TERM}) AS smape FROM accepted WHERE months_ago < 12 GROUP BY ALL)
        USING (series_id)"""

DEMAND_PATTERNS = f"{_SERIES_CTES}, {_PATTERNS_CTE} FROM patterns"

FORECAST_INTERMITTENT = f"""{_SERIES_CTES}, {_PATTERNS_CTE},
    demands AS (
        SELECT series_id, y_demand, month_count - months_ago AS month, demand_months,
               row_number() OVER (PARTITION BY series_id ORDER BY ds) AS number
        FROM accepted JOIN patterns USING (series_id) WHERE y_demand > 0 AND pattern IN ('intermittent', 'lumpy')),
    smoothed AS (
        SELECT *, y_demand AS demand_size, month::DOUBLE AS demand_interval FROM demands WHERE number = 1
        UNION ALL
        SELECT d.*, demand_size + (d.y_demand - demand_size) / 10,
               demand_interval + (d.month - s.month - demand_interval) / 10
        FROM smoothed s JOIN demands d ON d.series_id = s.series_id AND d.number = s.number + 1)
    SELECT series_id, ds, demand_size, demand_interval, demand_size / demand_interval AS y_hat
    FROM smoothed JOIN next_year USING (series_id) WHERE number = demand_months"""

FORECAST_INTERVALS = f"""{_SERIES_CTES}
    SELECT series_id, ds, y_hat, greatest(y_hat + errors[ceil(len(errors) / 10)::INT], 0) AS y_low,
           greatest(y_hat + errors[ceil(9 * len(errors) / 10)::INT], 0) AS y_high, len(errors)::INT AS error_count
    FROM next_year JOIN (SELECT series_id, list_sort(list(y_demand - last_year)) AS errors
                         FROM accepted WHERE last_year IS NOT NULL GROUP BY ALL) USING (series_id)"""
