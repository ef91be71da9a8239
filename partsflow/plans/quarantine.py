"""Quarantine overlapping rate bands and unrated vehicles so they are not double-counted or treated as zero."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.operators import market, quality
from partsflow.plans.sizing import get_eligible_fleet_for_year
from partsflow.sources.inputs import Sources
from partsflow.sources.scratch import materialize
from partsflow.sources.warehouse import Warehouse

OVERLAP_REPORT_TABLE = "quality_overlapping_rate_bands"
OVERLAPPING_RATES_TABLE = "quarantine_replacement_rates"
CLEAN_RATES_TABLE = "silver_clean_replacement_rates"
UNCOVERED_AGES_TABLE = "quarantine_uncovered_ages"
UNRATED_VEHICLES_TABLE = "quarantine_unrated_vehicles"
STRICT_METRICS_TABLE = "gold_market_potential_share_strict"


def quarantine_overlapping_rates(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Write each rate row to the clean or quarantine table and return the report of overlapping bands."""
    overlap_report = warehouse.overwrite(
        OVERLAP_REPORT_TABLE, quality.find_overlapping_rate_bands(sources.rates)
    )
    clean_rates, overlapping_rates = quality.split_rates(sources.rates, overlap_report)
    warehouse.overwrite_all(
        {CLEAN_RATES_TABLE: clean_rates, OVERLAPPING_RATES_TABLE: overlapping_rates}
    )
    return overlap_report


def quarantine_uncovered_ages(
    sources: Sources, warehouse: Warehouse, year: int
) -> DataFrame:
    uncovered_ages = quality.find_uncovered_ages(
        get_eligible_fleet_for_year(sources, year), sources.rates
    )
    return warehouse.overwrite(UNCOVERED_AGES_TABLE, uncovered_ages)


def publish_strict_metrics(
    sources: Sources, warehouse: Warehouse, year: int
) -> DataFrame:
    """Publish market potential and share, counting each vehicle once and applying only clean rates."""
    eligible_fleet = get_eligible_fleet_for_year(sources, year)
    quarantine_overlapping_rates(sources, warehouse)
    fleet_with_rates = market.attach_current_age_rates(
        eligible_fleet, warehouse.read(CLEAN_RATES_TABLE)
    )
    # VINs would dominate the materialized size, and only quarantined rows need them.
    fleet_with_rates = materialize(
        fleet_with_rates.withColumn("vin", F.expr("IF(annual_rate IS NULL, vin, NULL)"))
    )
    tables = {
        UNRATED_VEHICLES_TABLE: quality.find_unrated_vehicles(fleet_with_rates),
        STRICT_METRICS_TABLE: market.attach_sales(
            market.strict_market_potential(fleet_with_rates), sources.sales, year
        ),
    }
    return warehouse.overwrite_all(tables)[STRICT_METRICS_TABLE]
