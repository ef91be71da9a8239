"""Queries for replacement potential and captured market share: the market job and its downstream reports."""

from pyspark.sql import DataFrame, SparkSession

from partsflow.operators import fleet, market, market_reports, sketches
from partsflow.plans import market_history, market_job, quarantine, release, sizing
from partsflow.queries import CLOSED_AT, FIRST_YEAR, RELEASE_CUTOFFS, YEAR
from partsflow.sources.inputs import Sources
from partsflow.sources.scratch import materialize
from partsflow.sources.warehouse import Warehouse


def market_potential_share(spark: SparkSession, folder: str) -> DataFrame:
    """Run the market job and return the published metrics."""
    sources = Sources.in_folder(spark, folder)
    return market_job.run_market_job(
        sources, Warehouse.scratch(spark), YEAR, write=True
    ).metrics


def publish_layer_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the bronze, silver and gold tables and return their row counts."""
    warehouse = Warehouse.scratch(spark)
    market_job.publish_layers(Sources.in_folder(spark, folder), warehouse, YEAR)
    return market_job.count_layer_rows(warehouse)


def demo_market_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the market job on synthetic data with the same vehicle count as the source table."""
    vehicle_count = Sources.in_folder(spark, folder).vehicles.count()
    return market_job.run_demo_job(
        Warehouse.scratch(spark), vehicle_count, year=YEAR, write=True
    ).metrics


def market_metrics_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Compute potential and claim metrics when no sales source is available."""
    sources = Sources.in_folder(spark, folder)
    return market.attach_actuals(
        sizing.compute_potential_for_year(sources, YEAR), sources.claims, None, YEAR
    )


def market_metrics_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Compute potential and share with vehicles deduplicated and invalid rates quarantined."""
    return quarantine.publish_strict_metrics(
        Sources.in_folder(spark, folder), Warehouse.scratch(spark), YEAR
    )


def top_potential(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 market-part pairs by potential."""
    return market_reports.top_potential(
        sizing.compute_metrics_for_year(Sources.in_folder(spark, folder), YEAR)
    )


def uncaptured_top_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 parts per market by uncaptured potential."""
    sources = Sources.in_folder(spark, folder)
    metrics = market.attach_sales(
        sizing.compute_potential_for_year(sources, YEAR), sources.sales, YEAR
    )
    return market_reports.uncaptured_top_parts(metrics)


def market_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the metrics to the market, part and grand total levels."""
    sources = Sources.in_folder(spark, folder)
    eligible_fleet = materialize(sizing.get_eligible_fleet_for_year(sources, YEAR))
    potential = market.market_potential(eligible_fleet, sources.rates)
    metrics = market.attach_actuals(potential, sources.claims, sources.sales, YEAR)
    return market_reports.market_rollup(metrics, eligible_fleet)


def rated_fleet_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return vehicle-level potential with each vehicle's age and applied replacement rate."""
    sources = Sources.in_folder(spark, folder)
    return market_reports.rated_fleet_detail(
        sizing.get_eligible_fleet_for_year(sources, YEAR), sources.rates
    )


def potential_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate potential by market, model type and BR code."""
    sources = Sources.in_folder(spark, folder)
    fitments = sizing.resolve_fitments_for_year(sources, YEAR)
    return market_reports.potential_by_model(
        fitments, sources.vehicles, sources.fleet, sources.rates, YEAR
    )


def potential_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Project potential over the next five years as the current fleet ages."""
    sources = Sources.in_folder(spark, folder)
    return market_reports.project_potential(
        sizing.resolve_fitments_for_year(sources, YEAR),
        sources.fleet,
        sources.rates,
        YEAR,
    )


def unmatched_actuals(spark: SparkSession, folder: str) -> DataFrame:
    """Report sales and claims excluded from the metrics, with the exclusion reason."""
    sources = Sources.in_folder(spark, folder)
    eligible_matches = sizing.get_in_operation_matches(
        sources, YEAR, vehicle_columns=()
    )
    return market_reports.unmatched_actuals(
        eligible_matches, sources.parts, sources.claims, sources.sales, YEAR
    )


def fleet_in_operation(spark: SparkSession, folder: str) -> DataFrame:
    """Count vehicles in operation, fleet entries and fleet exits per market and month end."""
    return fleet.fleet_in_operation(
        Sources.in_folder(spark, folder).fleet, FIRST_YEAR, YEAR
    )


def backfill_market_years(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill six years of metrics, including the prior-year share on each row."""
    return market_history.backfill_years(
        Sources.in_folder(spark, folder), Warehouse.scratch(spark), FIRST_YEAR, YEAR
    )


def restate_late_actuals(spark: SparkSession, folder: str) -> DataFrame:
    """Close the reporting year, then restate the rows affected by late-arriving sales and claims."""
    sources = Sources.in_folder(spark, folder)
    closed_metrics = market_history.close_year(
        sources, Warehouse.scratch(spark), YEAR, CLOSED_AT
    )
    return market_history.restate_late_actuals(sources, closed_metrics, YEAR, CLOSED_AT)


def controlled_release(spark: SparkSession, folder: str) -> DataFrame:
    """Attempt six quarterly metric releases, each gated on validation of new records, and return the release log."""
    return release.release_metrics(
        Sources.in_folder(spark, folder),
        Warehouse.scratch(spark),
        YEAR,
        RELEASE_CUTOFFS,
    )


def approx_eligible_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct eligible vehicle counts at four aggregation levels from persisted sketches."""
    vehicle_sketches = sizing.publish_vehicle_sketches(
        Sources.in_folder(spark, folder), Warehouse.scratch(spark), YEAR
    )
    return sketches.estimate_distinct_vehicles(vehicle_sketches)


def approx_share_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of captured share across the parts in each market."""
    sources = Sources.in_folder(spark, folder)
    return sketches.estimate_share_quantiles(
        market.attach_sales(
            sizing.compute_potential_for_year(sources, YEAR), sources.sales, YEAR
        )
    )


def approx_frequent_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent parts in each market's sales records."""
    return sketches.find_frequent_parts(Sources.in_folder(spark, folder).sales)
