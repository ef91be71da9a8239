"""Individual steps of the market job, for tracing where a vehicle, rule or quantity is filtered out."""

from pyspark.sql import DataFrame, SparkSession

from partsflow.functions.fitment import MATCH_TIERS
from partsflow.operators import market, matching, reconciliation
from partsflow.plans import sizing, stand_ins
from partsflow.queries import AS_OF, YEAR
from partsflow.queries.upkeep import with_option_codes
from partsflow.sources import demo
from partsflow.sources.inputs import Sources


def _match_lane(sources: Sources, tier: str) -> DataFrame:
    return matching.match_single_tier(
        sizing.get_rules_for_year(sources, YEAR), sources.vehicles, tier
    )


def _format_rule_options(rules: DataFrame) -> DataFrame:
    return with_option_codes(rules, "required_options")


def active_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the part numbers that have an active catalog row."""
    return matching.active_parts(Sources.in_folder(spark, folder).parts)


def rules_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active rules effective at year end."""
    return _format_rule_options(
        matching.filter_effective_rules(Sources.in_folder(spark, folder).rules, AS_OF)
    )


def rules_for_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the effective rules for active parts."""
    return _format_rule_options(
        sizing.get_rules_for_year(Sources.in_folder(spark, folder), YEAR)
    )


def rule_lanes(spark: SparkSession, folder: str) -> DataFrame:
    """Return every rule row with its match tier."""
    return _format_rule_options(
        matching.with_match_tier(Sources.in_folder(spark, folder).rules)
    )


def match_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Return matches for rules that specify both BM and BR."""
    return _match_lane(Sources.in_folder(spark, folder), "exact")


def match_bm(spark: SparkSession, folder: str) -> DataFrame:
    """Return matches for rules that specify BM but not BR."""
    return _match_lane(Sources.in_folder(spark, folder), "bm_only")


def match_br(spark: SparkSession, folder: str) -> DataFrame:
    """Return matches for rules that specify BR but not BM."""
    return _match_lane(Sources.in_folder(spark, folder), "br_only")


def match_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return matches for rules that apply to an entire model type."""
    return _match_lane(Sources.in_folder(spark, folder), "model_only")


def union_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Match the four tiers separately and union the results. The output must equal a single-pass match."""
    sources = Sources.in_folder(spark, folder)
    return matching.union_matches(*[_match_lane(sources, tier) for tier in MATCH_TIERS])


def applicability_broadcast(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve all matches with a broadcast hint on the rules."""
    return sizing.resolve_matches_for_year(
        Sources.in_folder(spark, folder), YEAR, broadcast_rules=True
    )


def match_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the symmetric difference of the previous (left) and current (right) year-end match keys."""
    sources = Sources.in_folder(spark, folder)
    return reconciliation.match_differences(
        sizing.resolve_matches_for_year(sources, YEAR - 1),
        sizing.resolve_matches_for_year(sources, YEAR),
    )


def candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and checksum of the cross join of vehicle rows and active parts."""
    sources = Sources.in_folder(spark, folder)
    return reconciliation.summarize_candidate_pairs(sources.parts, sources.vehicles)


def distinct_fitments(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate matches to one row per vehicle, part and market."""
    return matching.distinct_fitments(
        sizing.resolve_matches_for_year(Sources.in_folder(spark, folder), YEAR)
    )


def fleet_in_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active fleet rows whose validity interval overlaps the year."""
    return market.fleet_in_year(Sources.in_folder(spark, folder).fleet, YEAR)


def eligible_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """Return fitments for vehicles in operation, at each age recorded in the fleet table."""
    sources = Sources.in_folder(spark, folder)
    return market.eligible_fleet(
        sizing.resolve_fitments_for_year(sources, YEAR), sources.fleet, YEAR
    )


def market_potential(spark: SparkSession, folder: str) -> DataFrame:
    """Compute eligible vehicle counts and expected replacements per market and part."""
    return sizing.compute_potential_for_year(Sources.in_folder(spark, folder), YEAR)


def claim_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the year's approved warranty quantity per market and part."""
    return market.claim_totals(Sources.in_folder(spark, folder).claims, YEAR)


def sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the year's sales quantity per market and part."""
    return market.sales_totals(Sources.in_folder(spark, folder).sales, YEAR)


def calculate_market_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the main job's metrics, skipping validation and publishing."""
    sources = Sources.in_folder(spark, folder)
    matches = sizing.resolve_matches_for_year(sources, YEAR)
    return market.calculate_market_metrics(
        matches, sources.fleet, sources.rates, sources.claims, sources.sales, YEAR
    )


def generate_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Generate placeholder rules mapping each catalog row to one vehicle build, for deployments with no rules yet."""
    sources = Sources.in_folder(spark, folder)
    return _format_rule_options(
        stand_ins.generate_placeholder_rules(sources.parts, sources.vehicles)
    )


def derive_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a placeholder fleet row for each vehicle row."""
    return demo.derive_fleet(Sources.in_folder(spark, folder).vehicles)


def rate_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Generate placeholder rate bands for every catalog row in each market that has vehicles."""
    sources = Sources.in_folder(spark, folder)
    return stand_ins.generate_placeholder_rates(sources.parts, sources.vehicles)


def sample_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Generate placeholder claims for a deterministic sample of fitments."""
    return demo.sample_claims(
        sizing.resolve_matches_for_year(Sources.in_folder(spark, folder), YEAR), YEAR
    )


def sample_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Generate placeholder sales for a deterministic sample of fitments."""
    return demo.sample_sales(
        sizing.resolve_matches_for_year(Sources.in_folder(spark, folder), YEAR), YEAR
    )
