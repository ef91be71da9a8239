"""Warranty claim validation and modeling queries."""

from pyspark.sql import DataFrame, SparkSession

from partsflow.functions.dates import year_start
from partsflow.operators import survival, warranty
from partsflow.operators.market import approved_claims
from partsflow.plans.sizing import get_eligible_fleet_for_year, get_rules_for_year
from partsflow.queries import AS_OF, FIRST_YEAR, YEAR
from partsflow.sources.inputs import Sources


def claim_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each claim against the fleet and rules as of its claim date."""
    sources = Sources.in_folder(spark, folder)
    return warranty.claim_eligibility(
        sources.claims, sources.parts, sources.vehicles, sources.rules, sources.fleet
    )


def repeat_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Find repeat claims for the same vehicle and part within 90 days."""
    return warranty.repeat_claims(Sources.in_folder(spark, folder).claims)


def observed_replacement_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the replacement rates observed in claims with the assumed rates."""
    sources = Sources.in_folder(spark, folder)
    eligible_fleet = get_eligible_fleet_for_year(
        sources, YEAR, warranty.claimed_bits(approved_claims(sources.claims, YEAR))
    )
    return warranty.observed_replacement_rates(
        eligible_fleet, sources.rates, sources.claims, YEAR
    )


def replacement_rate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Model claim frequency as a function of vehicle age in each market."""
    sources = Sources.in_folder(spark, folder)
    return warranty.fit_replacement_rate_model(
        get_eligible_fleet_for_year(sources, YEAR), sources.claims, YEAR
    )


def part_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each part's survival curve for time to first warranty replacement.

    Only vehicles that entered service within the period covered by the claim history are included.
    """
    sources = Sources.in_folder(spark, folder)
    service_periods = survival.compute_service_periods(
        sources.fleet, year_start(FIRST_YEAR), AS_OF
    )
    lifetimes = survival.compute_part_lifetimes(
        get_rules_for_year(sources, YEAR),
        sources.vehicles,
        service_periods,
        sources.claims,
    )
    return survival.compute_survival_curves(lifetimes)
