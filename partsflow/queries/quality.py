"""Data quality checks for the source tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from partsflow.operators import quality
from partsflow.plans import quarantine
from partsflow.queries import YEAR
from partsflow.sources.inputs import Sources, read_raw
from partsflow.sources.warehouse import Warehouse


def contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Report grain and row-level check violations for each source. Stored types must match the declared schema."""
    violation_dfs = [
        quality.check_data_contract(read_raw(spark, folder, table), table)
        for table in quality.GRAINS
    ]
    return reduce(DataFrame.union, violation_dfs)


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find referenced part numbers and VINs that are missing from the master tables."""
    return quality.find_orphan_references(Sources.in_folder(spark, folder).table)


def overlapping_rate_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return overlapping rate bands."""
    return quarantine.quarantine_overlapping_rates(
        Sources.in_folder(spark, folder), Warehouse.scratch(spark)
    )


def uncovered_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return eligible vehicles whose age is not covered by any rate band."""
    return quarantine.quarantine_uncovered_ages(
        Sources.in_folder(spark, folder), Warehouse.scratch(spark), YEAR
    )


def fleet_interval_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find vehicles whose active fleet records have overlapping validity intervals."""
    return quality.fleet_interval_conflicts(Sources.in_folder(spark, folder).fleet)


def bm_br_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parent BR codes observed for each BM code."""
    return quality.bm_br_hierarchy(Sources.in_folder(spark, folder).vehicles)
