"""The main job: match parts to vehicles, validate the matcher, size the market and publish nine tables."""

import json
import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.functions.dates import year_end
from partsflow.operators.market import calculate_market_metrics
from partsflow.operators.market_reports import top_potential
from partsflow.operators.matching import resolve_applicability, rules_for_parts
from partsflow.operators.reconciliation import (
    Sample,
    bounded_sample,
    reconcile_matchers,
    assert_no_mismatches,
)
from partsflow.plans.sizing import (
    MATCH_SOURCES,
    resolve_matches_for_year,
    compute_metrics_for_year,
)
from partsflow.session import run_concurrently
from partsflow.sources import demo
from partsflow.sources.inputs import Sources
from partsflow.sources.scratch import materialize
from partsflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REPORTING_YEAR = 2025
DEMO_VEHICLES = 10_000
DEMO_PARTS = 500

APPLICABILITY_TABLE = "silver_parts_applicability"
METRICS_TABLE = "gold_market_potential_share"
RECONCILIATION_TABLE = "matcher_reconciliation"

# Published tables that are unmodified copies of a source, mapped to the source name.
SOURCE_COPIES = {
    "bronze_parts_master": "parts_master",
    "bronze_vehicles": "vehicles",
    "bronze_fleet": "fleet",
    "silver_fitment_rules": "fitment_rules",
    "silver_replacement_rates": "replacement_rates",
    "silver_claims": "warranty_claims",
    "silver_sales": "commercial_sales",
}
LAYER_TABLES = (*SOURCE_COPIES, APPLICABILITY_TABLE, METRICS_TABLE)


@dataclass(frozen=True)
class MarketRun:
    applicability: DataFrame
    metrics: DataFrame
    summary: dict

    def summary_json(self) -> str:
        return json.dumps(self.summary)

    def top(self, k: int = 50) -> DataFrame:
        return top_potential(self.metrics, k)


def draw_audit_sample(sources: Sources) -> Sample:
    """Return a bounded sample of the sources, materialized to avoid repeated full table scans."""
    sample = bounded_sample(*sources.tables(*MATCH_SOURCES))
    parts, vehicles = run_concurrently(
        sources.spark,
        lambda: materialize(sample.parts),
        lambda: materialize(sample.vehicles),
    )
    return Sample(parts, vehicles, rules_for_parts(sources.rules, parts))


def reconcile_sample(sources: Sources, as_of_date: date) -> DataFrame:
    """Run both matchers on the audit sample and return the reconciliation report."""
    return reconcile_matchers(*draw_audit_sample(sources), as_of_date)


def record_reconciliation(
    sources: Sources, warehouse: Warehouse, as_of_date: date
) -> DataFrame:
    """Write the reconciliation report with its checksum, then raise if it contains a mismatch."""
    report = warehouse.overwrite(
        RECONCILIATION_TABLE, reconcile_sample(sources, as_of_date)
    )
    assert_no_mismatches(report)
    return report


def publish_applicability(
    sources: Sources,
    warehouse: Warehouse,
    as_of_date: date,
    broadcast_rules: bool = False,
) -> DataFrame:
    """Publish the matches for ``as_of_date``, storing the date in the same files as schema metadata."""
    matches = resolve_applicability(
        *sources.tables(*MATCH_SOURCES), as_of_date, broadcast_rules
    )
    matches_with_metadata = matches.withMetadata(
        "is_applicable", {"as_of_date": f"{as_of_date:%Y-%m-%d}"}
    )
    return warehouse.overwrite(APPLICABILITY_TABLE, matches_with_metadata)


def get_published_as_of_date(matches: DataFrame) -> date | None:
    """Return the as-of date that :func:`publish_applicability` stored in the schema metadata, if present."""
    iso_date = matches.schema["is_applicable"].metadata.get("as_of_date")
    return date.fromisoformat(iso_date) if iso_date else None


def _publish_source_copies(sources: Sources, warehouse: Warehouse) -> None:
    warehouse.overwrite_all(
        dict(zip(SOURCE_COPIES, sources.tables(*SOURCE_COPIES.values())))
    )


def _publish_metrics(warehouse: Warehouse, year: int) -> None:
    """Build the gold table from the stored bronze and silver tables to keep the layers consistent."""
    input_tables = (
        APPLICABILITY_TABLE,
        "bronze_fleet",
        "silver_replacement_rates",
        "silver_claims",
        "silver_sales",
    )
    warehouse.overwrite(
        METRICS_TABLE,
        calculate_market_metrics(*map(warehouse.read, input_tables), year),
    )


def publish_layers(
    sources: Sources, warehouse: Warehouse, year: int = REPORTING_YEAR
) -> None:
    """Validate that every source exists with its required columns, then overwrite the nine tables."""
    sources.tables(*SOURCE_COPIES.values())
    run_concurrently(
        warehouse.spark,
        lambda: publish_applicability(sources, warehouse, year_end(year)),
        lambda: _publish_source_copies(sources, warehouse),
    )
    _publish_metrics(warehouse, year)


def count_layer_rows(warehouse: Warehouse) -> DataFrame:
    """Return the layer and row count for each of the nine tables."""
    counts = warehouse.row_counts(LAYER_TABLES)
    return counts.select(
        "table_name",
        F.substring_index("table_name", "_", 1).alias("layer"),
        "row_count",
    )


def run_market_job(
    sources: Sources,
    warehouse: Warehouse,
    year: int = REPORTING_YEAR,
    write: bool = False,
) -> MarketRun:
    """Size the market for ``year`` using the rules active at year end.

    Tables are published only if ``write`` is set, every source has its required columns, and both matchers agree.
    """
    sources.tables(*SOURCE_COPIES.values())
    reconciliation = assert_no_mismatches(reconcile_sample(sources, year_end(year)))
    if write:
        publish_layers(sources, warehouse, year)
    return _finalize_run(sources, warehouse, year, write, reconciliation)


def run_demo_job(
    warehouse: Warehouse,
    vehicle_count: int = DEMO_VEHICLES,
    part_count: int = DEMO_PARTS,
    year: int = REPORTING_YEAR,
    write: bool = False,
) -> MarketRun:
    """Run the market job on synthetic sources of the given size, sampling claims and sales from its matches."""
    sources = Sources.of(
        warehouse.spark,
        **demo.build_synthetic_sources(warehouse.spark, vehicle_count, part_count),
    )
    reconciliation = assert_no_mismatches(reconcile_sample(sources, year_end(year)))
    matches = (
        publish_applicability(sources, warehouse, year_end(year))
        if write
        else resolve_matches_for_year(sources, year)
    )
    sources = sources.with_tables(
        warranty_claims=demo.sample_claims(matches, year),
        commercial_sales=demo.sample_sales(matches, year),
    )
    if write:
        _publish_source_copies(sources, warehouse)
        _publish_metrics(warehouse, year)
    return _finalize_run(sources, warehouse, year, write, reconciliation)


def _finalize_run(
    sources: Sources,
    warehouse: Warehouse,
    year: int,
    tables_written: bool,
    reconciliation: dict,
) -> MarketRun:
    """Log the run summary and return the published tables, or lazy DataFrames if nothing was written."""
    summary = {
        "status": "success",
        "reporting_year": year,
        "target_schema": str(warehouse),
        "tables_written": tables_written,
        "reconciliation": reconciliation,
        "row_counts": (
            dict(warehouse.row_counts(LAYER_TABLES).collect()) if tables_written else {}
        ),
    }
    if tables_written:
        run = MarketRun(
            warehouse.read(APPLICABILITY_TABLE), warehouse.read(METRICS_TABLE), summary
        )
    else:
        run = MarketRun(
            resolve_matches_for_year(sources, year),
            compute_metrics_for_year(sources, year),
            summary,
        )
    log.info(run.summary_json())
    return run
