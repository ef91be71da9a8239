"""Ratios and error metrics that handle division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def share_pct(sales: str, potential: str) -> Column:
    """Return sales as an uncapped percentage of potential, or null if sales is null or potential is not positive."""
    return F.expr(f"IF({potential} > 0, 100 * {sales} / {potential}, NULL)")


def reduction_pct(matched_pairs: str, total_pairs: str) -> Column:
    """Return the percentage of vehicle-part pairs that do not match, or 0 if there are no pairs."""
    return F.expr(
        f"coalesce(100 * (1 - try_divide({matched_pairs}, {total_pairs})), 0D)"
    )


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and +/-infinity. Relies on Spark ordering NaN above infinity."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column | str) -> Column:
    """Return the mean of an array, or null if it is empty."""
    return F.try_divide(array_sum(values), F.size(values))


def smape(actuals: Column | str, forecasts: Column | str) -> Column:
    """Return the symmetric mean absolute percentage error (0 to 2) over the months with actuals."""

    def compute_error(actual: Column, forecast: Column) -> Column:
        return F.coalesce(
            2 * F.try_divide(F.abs(actual - forecast), F.abs(actual) + F.abs(forecast)),
            F.lit(0.0),
        )

    return F.try_divide(
        array_sum(F.zip_with(actuals, forecasts, compute_error)), F.size(actuals)
    )
