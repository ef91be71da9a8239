"""Queries for part-to-vehicle fitment and fitment rule analysis."""

from pyspark.sql import DataFrame, SparkSession

from partsflow.functions.dates import year_end
from partsflow.operators import (
    applicability,
    reconciliation,
    rule_analysis,
    rule_proposals,
)
from partsflow.plans import fitment_review, market_job
from partsflow.plans.sizing import resolve_matches_for_year, get_rules_for_year
from partsflow.queries import AS_OF, YEAR
from partsflow.sources.inputs import Sources
from partsflow.sources.warehouse import Warehouse


def resolve_applicability(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every vehicle-part match with the rule that produced it."""
    return market_job.publish_applicability(
        Sources.in_folder(spark, folder), Warehouse.scratch(spark), AS_OF
    )


def exhaustive_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit sample's matches using the independent reference matcher."""
    return reconciliation.exhaustive_matches(
        *market_job.draw_audit_sample(Sources.in_folder(spark, folder)), AS_OF
    )


def reconcile_matchers(spark: SparkSession, folder: str) -> DataFrame:
    """Verify that both matchers agree on the audit sample and return their counts."""
    report = market_job.record_reconciliation(
        Sources.in_folder(spark, folder), Warehouse.scratch(spark), AS_OF
    )
    return report.select(*reconciliation.RECONCILIATION_COLUMNS)


def candidate_reduction(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the number of matching vehicle-part pairs with the number of possible pairs."""
    sources = Sources.in_folder(spark, folder)
    matches = resolve_matches_for_year(sources, YEAR)
    return reconciliation.candidate_reduction(sources.parts, sources.vehicles, matches)


def rule_lane_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of rules and matches across the four match tiers."""
    sources = Sources.in_folder(spark, folder)
    return rule_analysis.profile_match_tiers(
        get_rules_for_year(sources, YEAR), sources.vehicles
    )


def most_specific_match(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most specific matching rule for each vehicle, part and position."""
    sources = Sources.in_folder(spark, folder)
    return applicability.most_specific_match(
        get_rules_for_year(sources, YEAR), sources.vehicles
    )


def applicability_between_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the matches added and removed since the previous year end."""
    sources = Sources.in_folder(spark, folder)
    return applicability.applicability_between_dates(
        sources.parts, sources.vehicles, sources.rules, year_end(YEAR - 1), AS_OF
    )


def fitment_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contiguous fitment periods for each vehicle-part pair."""
    sources = Sources.in_folder(spark, folder)
    return applicability.fitment_periods(sources.parts, sources.vehicles, sources.rules)


def vehicle_part_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """List the applicable parts for each vehicle."""
    sources = Sources.in_folder(spark, folder)
    return applicability.vehicle_part_coverage(
        get_rules_for_year(sources, YEAR), sources.vehicles
    )


def vehicle_configurations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the vehicles and applicable parts for each distinct vehicle configuration."""
    sources = Sources.in_folder(spark, folder)
    return applicability.vehicle_configurations(
        get_rules_for_year(sources, YEAR), sources.vehicles
    )


def option_near_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Find vehicles that fail to match a part because of a single option."""
    sources = Sources.in_folder(spark, folder)
    return applicability.option_near_misses(
        get_rules_for_year(sources, YEAR), sources.vehicles
    )


def rule_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Report each active rule's vehicle coverage, with the reason when a rule matches nothing."""
    sources = Sources.in_folder(spark, folder)
    return rule_analysis.rule_reach(get_rules_for_year(sources, YEAR), sources.vehicles)


def redundant_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Find rules subsumed by a more general rule."""
    return rule_analysis.find_redundant_rules(
        get_rules_for_year(Sources.in_folder(spark, folder), YEAR)
    )


def rule_version_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find versions of the same rule with overlapping validity periods."""
    return rule_analysis.rule_version_conflicts(Sources.in_folder(spark, folder).rules)


def trusted_decision_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Publish mismatches between the trusted system and the rules, in both directions, with the reason for each."""
    return fitment_review.publish_decision_audit(
        Sources.in_folder(spark, folder), Warehouse.scratch(spark), AS_OF
    )


def propose_missing_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Propose rules for fitments found only in the trusted system, with supporting and conflicting evidence."""
    sources = Sources.in_folder(spark, folder)
    rules = get_rules_for_year(sources, YEAR)
    return rule_proposals.propose_rules(
        sources.trusted_decisions, sources.parts, sources.vehicles, rules
    )


def fitment_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every match, flagging those overridden by an exclusion rule."""
    return fitment_review.publish_after_exclusions(
        Sources.in_folder(spark, folder), Warehouse.scratch(spark), AS_OF
    )
