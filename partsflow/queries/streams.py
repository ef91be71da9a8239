"""Streaming jobs, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from partsflow.plans.sizing import compute_potential_for_year, get_rules_for_year
from partsflow.queries import YEAR
from partsflow.sources.inputs import Sources, stream_source
from partsflow.sources.warehouse import Warehouse
from partsflow.streaming import claims, sales, vehicles


def stream_applicability(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the applicable parts for each vehicle in the change stream."""
    changes = stream_source(spark, folder, "vehicle_changes")
    rules = get_rules_for_year(Sources.in_folder(spark, folder), YEAR)
    return vehicles.stream_applicability(
        changes, rules, Warehouse.scratch(spark)
    ).result()


def stream_monthly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly demand from a sales stream with late and duplicate records."""
    sales_stream = stream_source(spark, folder, "commercial_sales")
    return sales.stream_monthly_demand(sales_stream, Warehouse.scratch(spark)).result()


def stream_market_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute year-to-date sales as a share of annual market potential at each month end."""
    sales_stream = stream_source(spark, folder, "commercial_sales")
    potential = compute_potential_for_year(Sources.in_folder(spark, folder), YEAR)
    return sales.stream_market_share(
        sales_stream, potential, Warehouse.scratch(spark), YEAR
    ).result()


def stream_claim_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum approved warranty quantities per market, part and year from a stream of claim versions."""
    claims_stream = stream_source(spark, folder, "warranty_claims")
    return claims.stream_claim_totals(claims_stream, Warehouse.scratch(spark)).result()
