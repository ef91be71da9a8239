"""Check matches against sources outside the rule catalog: exclusions and a trusted system's decisions."""

from datetime import date

from pyspark.sql import DataFrame

from partsflow.operators.applicability import apply_exclusions
from partsflow.operators.matching import resolve_applicability
from partsflow.operators.reconciliation import audit_decisions
from partsflow.plans.sizing import MATCH_SOURCES
from partsflow.sources.inputs import Sources
from partsflow.sources.warehouse import Warehouse

AUDIT_TABLE = "audit_trusted_decisions"
AFTER_EXCLUSIONS_TABLE = "silver_parts_applicability_after_exclusions"


def publish_decision_audit(
    sources: Sources, warehouse: Warehouse, as_of_date: date
) -> DataFrame:
    """Write trusted decisions that conflict with the rules and fitments the trusted system lacks, with reasons."""
    mismatches = audit_decisions(
        sources.trusted_decisions, *sources.tables(*MATCH_SOURCES), as_of_date
    )
    return warehouse.overwrite(AUDIT_TABLE, mismatches)


def publish_after_exclusions(
    sources: Sources, warehouse: Warehouse, as_of_date: date
) -> DataFrame:
    """Write all matches, flagging the excluded ones so that the market metrics skip them."""
    matches = resolve_applicability(*sources.tables(*MATCH_SOURCES), as_of_date)
    flagged_matches = apply_exclusions(
        matches, sources.vehicles, sources.exclusions, as_of_date
    )
    return warehouse.overwrite(AFTER_EXCLUSIONS_TABLE, flagged_matches)
