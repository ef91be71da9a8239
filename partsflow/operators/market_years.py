"""Multi-year market potential, computed with one matching run and a single pass over the fitments.

Mirrors the steps in :mod:`partsflow.operators.market`, using one column per year instead of one run per year.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partsflow.functions.dates import valid_between, valid_on, year_end, year_start
from partsflow.operators.joins import null_safe_join
from partsflow.operators.market import AGE, MARKET_PART, VEHICLE_IN_MARKET, attach_rates
from partsflow.operators.matching import (
    FITMENT_KEY,
    active_parts,
    match,
    rules_for_parts,
)


def potential_by_year(
    parts: DataFrame,
    vehicles: DataFrame,
    rules: DataFrame,
    fleet: DataFrame,
    rates: DataFrame,
    years: Sequence[int],
) -> DataFrame:
    """Compute eligible vehicle counts and potential per market, part and ``reporting_year``."""
    eligible = null_safe_join(
        _fitments(parts, vehicles, rules, years),
        _fleet_ages(fleet, years),
        VEHICLE_IN_MARKET,
    )
    cohorts = eligible.groupBy(*MARKET_PART, AGE).agg(
        *[
            F.expr(
                f"sum(IF(fits_{year}, fleet_rows_{year}, NULL)) AS fleet_rows_{year}"
            )
            for year in years
        ],
        *[
            F.expr(f"count_if(fits_{year} AND counts_{year}) AS vehicles_{year}")
            for year in years
        ],
    )
    yearly_total_exprs = [
        f"""struct({year} AS reporting_year, sum(vehicles_{year}) AS eligible_vehicle_count,
                   coalesce(sum(fleet_rows_{year} * annual_rate), 0D) AS total_market_potential_qty)"""
        for year in years
    ]
    return (
        attach_rates(cohorts, rates)
        .groupBy(*MARKET_PART)
        .agg(F.expr(f"array({', '.join(yearly_total_exprs)}) AS totals"))
        .selectExpr(*MARKET_PART, "inline(totals)")
        .filter("eligible_vehicle_count > 0")
    )


def _fitments(
    parts: DataFrame, vehicles: DataFrame, rules: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Return distinct fitments, with ``fits_<year>`` set if a matching rule is effective at that year end."""
    year_flags = {f"fits_{year}": valid_on(year_end(year)) for year in years}
    effective_rules = rules.filter(
        valid_between(year_end(min(years)), year_end(max(years)))
    )
    return (
        match(
            rules_for_parts(effective_rules, active_parts(parts)).withColumns(
                year_flags
            ),
            vehicles,
            ["part_number", *year_flags],
        )
        .groupBy(*FITMENT_KEY)
        .agg(*[F.bool_or(flag).alias(flag) for flag in year_flags])
    )


def _fleet_ages(fleet: DataFrame, years: Sequence[int]) -> DataFrame:
    """Compute ``fleet_rows_<year>`` per vehicle, market and age.

    ``counts_<year>`` flags the lowest age with rows in that year, so each vehicle is counted once per market.
    """
    year_filters = {
        year: valid_between(year_start(year), year_end(year)) for year in years
    }
    age_window = Window.partitionBy(*VEHICLE_IN_MARKET).orderBy(AGE)
    return (
        fleet.filter(valid_between(year_start(min(years)), year_end(max(years))))
        .dropna(subset=list(VEHICLE_IN_MARKET))
        .groupBy(*VEHICLE_IN_MARKET, AGE)
        .agg(
            *[
                F.sum(F.when(overlaps_year, 1)).alias(f"fleet_rows_{year}")
                for year, overlaps_year in year_filters.items()
            ]
        )
        .withColumns(
            {
                f"counts_{year}": F.isnotnull(f"fleet_rows_{year}")
                & (F.count(f"fleet_rows_{year}").over(age_window) == 1)
                for year in years
            }
        )
    )
