"""Queries that ingest extracts and merge changes into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from partsflow.functions.fitment import format_options
from partsflow.operators import changes
from partsflow.operators.matching import RULE_KEY
from partsflow.plans import ingest, upkeep
from partsflow.queries import AS_OF, YEAR
from partsflow.sources.inputs import Sources
from partsflow.sources.warehouse import Warehouse


def with_option_codes(rows: DataFrame, options: str) -> DataFrame:
    """Replace the array column named by ``options`` with the formatted string column ``option_codes``."""
    return rows.withColumn(options, format_options(options)).withColumnRenamed(
        options, "option_codes"
    )


def ingest_vehicle_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the JSON vehicle extracts and return the outcome for each line."""
    load_result = ingest.load_extracts(
        Sources.in_folder(spark, folder).extract_lines,
        Warehouse.scratch(spark),
        "vehicle",
    )
    return with_option_codes(load_result.outcomes(), "installed_options")


def ingest_sales_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the delimited sales extracts and return the outcome for each line."""
    load_result = ingest.load_extracts(
        Sources.in_folder(spark, folder).extract_lines,
        Warehouse.scratch(spark),
        "sales",
    )
    return load_result.outcomes()


def merge_rule_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the rule change log into the stored rules and return the result."""
    merged = upkeep.merge_rule_changes(
        Sources.in_folder(spark, folder), Warehouse.scratch(spark)
    )
    return with_option_codes(merged.drop("last_changed_at"), "required_options")


def merge_vehicle_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the vehicle change log into the stored vehicles and return the result."""
    merged = upkeep.merge_vehicle_changes(
        Sources.in_folder(spark, folder), Warehouse.scratch(spark)
    )
    return with_option_codes(merged.drop("last_changed_at"), "installed_options")


def upsert_claim_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert claim lines and return the latest stored version of each claim."""
    return upkeep.upsert_claim_lines(
        Sources.in_folder(spark, folder), Warehouse.scratch(spark)
    )


def rule_audit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the revisions of each changed rule, with the period in which each was current."""
    history = upkeep.record_rule_history(
        Sources.in_folder(spark, folder), Warehouse.scratch(spark)
    )
    return history.select(
        "change_id",
        *RULE_KEY,
        "part_number",
        "is_active",
        "revision",
        "recorded_from",
        "recorded_to",
        "is_current"
    )


def refresh_applicability(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored matches from rule and vehicle changes, and return the added and removed matches."""
    return upkeep.refresh_applicability(
        Sources.in_folder(spark, folder), Warehouse.scratch(spark), AS_OF
    )


def rule_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the impact of pending rule changes on eligible vehicles and market potential. Nothing is written."""
    sources = Sources.in_folder(spark, folder)
    return changes.rule_change_impact(
        sources.parts,
        sources.vehicles,
        sources.rules,
        sources.rule_changes,
        sources.fleet,
        sources.rates,
        YEAR,
    )
