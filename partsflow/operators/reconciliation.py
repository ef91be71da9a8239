"""Reconcile the optimized matcher against an independent baseline and against a trusted system's decisions."""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.functions.dates import valid_on
from partsflow.functions.fitment import options_satisfied
from partsflow.functions.measures import reduction_pct
from partsflow.operators.joins import (
    null_safe_join,
    with_exists_flag,
    compare_key_presence,
    spread,
)
from partsflow.operators.matching import (
    FITMENT_KEY,
    MATCH_KEY,
    active_parts,
    find_candidate_matches,
    resolve_applicability,
    rules_for_parts,
)
from partsflow.sources.schemas import SCHEMAS

SAMPLE_VEHICLES = 5_000
SAMPLE_PARTS = 400
MAX_CANDIDATE_PAIRS = 2_000_000

# In orderBy().limit(), each task sends its top N rows to one final task. Capping the task count bounds its input.
MAX_SAMPLING_TASKS = 2_000

CHECKSUM_PRIME = 2**31 - 1

RECONCILIATION_COLUMNS = (
    "vehicle_count",
    "active_part_count",
    "naive_candidate_pairs",
    "unique_vehicle_part_match_count",
    "optimized_match_count",
    "baseline_match_count",
    "baseline_only_mismatch_count",
    "optimized_only_mismatch_count",
    "candidate_reduction_pct",
)


class MatcherMismatch(AssertionError):
    """Raised when the optimized and baseline matchers return different rows for the same input."""


class Sample(NamedTuple):
    parts: DataFrame
    vehicles: DataFrame
    rules: DataFrame


@dataclass(frozen=True)
class CandidateSpace:
    vehicle_count: int
    active_part_count: int
    naive_candidate_pairs: int
    pair_checksum: int


def bounded_sample(
    parts: DataFrame,
    vehicles: DataFrame,
    rules: DataFrame,
    n_vehicles: int = SAMPLE_VEHICLES,
    n_parts: int = SAMPLE_PARTS,
) -> Sample:
    """Return the first ``n_parts`` parts and ``n_vehicles`` vehicles, with the rules for those parts.

    Sorting by every column keeps the sample deterministic, even with duplicate keys.
    """

    def sort_and_limit(df: DataFrame, table: str, limit: int) -> DataFrame:
        columns = SCHEMAS[table].names
        return (
            df.select(*columns)
            .coalesce(MAX_SAMPLING_TASKS)
            .orderBy(*columns)
            .limit(limit)
        )

    parts = sort_and_limit(parts, "parts_master", n_parts)
    return Sample(
        parts,
        sort_and_limit(vehicles, "vehicles", n_vehicles),
        rules_for_parts(rules, parts),
    )


def summarize_candidate_pairs(parts: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return a one-row summary of all (vehicle row, active part) pairs without computing the cross join.

    ``pair_checksum`` is the sum of hash(vin) * hash(part) over all pairs, modulo a prime. It is
    computed as the product of the two hash sums and is independent of row order.
    """

    def hash_column(df: DataFrame, column: str, is_vehicle: bool) -> DataFrame:
        return df.selectExpr(
            f"{is_vehicle} AS is_vehicle",
            f"CAST(xxhash64({column}) AS decimal(28, 0)) AS hash",
        )

    def hash_sum(condition: str) -> str:
        return f"CAST(pmod(coalesce(sum(hash) FILTER (WHERE {condition}), 0), {CHECKSUM_PRIME}) AS long)"

    return (
        hash_column(vehicles, "vin", True)
        .union(hash_column(active_parts(parts), "part_number", False))
        .selectExpr(
            "count_if(is_vehicle) AS vehicle_count",
            "count_if(NOT is_vehicle) AS active_part_count",
            "count_if(is_vehicle) * count_if(NOT is_vehicle) AS naive_candidate_pairs",
            f"{hash_sum('is_vehicle')} * {hash_sum('NOT is_vehicle')} % {CHECKSUM_PRIME} AS pair_checksum",
        )
    )


def check_candidate_pairs(
    parts: DataFrame, vehicles: DataFrame, max_pairs: int = MAX_CANDIDATE_PAIRS
) -> CandidateSpace:
    """Return the candidate space, or raise ``ValueError`` if it has more than ``max_pairs`` pairs.

    Only the optimized matcher scales beyond that limit.
    """
    space = CandidateSpace(
        **summarize_candidate_pairs(parts, vehicles).first().asDict()
    )
    if space.naive_candidate_pairs > max_pairs:
        raise ValueError(
            f"{space.vehicle_count:,} vehicles and {space.active_part_count:,} parts make "
            f"{space.naive_candidate_pairs:,} candidate pairs, but at most {max_pairs:,} are allowed; take a sample"
        )
    return space


def exhaustive_matches(
    parts: DataFrame,
    vehicles: DataFrame,
    rules: DataFrame,
    as_of_date: date,
    max_candidate_pairs: int = MAX_CANDIDATE_PAIRS,
) -> DataFrame:
    """Return the match keys for a bounded input by testing each vehicle against every rule for its model type."""
    check_candidate_pairs(parts, vehicles, max_candidate_pairs)
    return _evaluate_rules_directly(parts, vehicles, rules, as_of_date)


def _evaluate_rules_directly(
    parts: DataFrame, vehicles: DataFrame, rules: DataFrame, as_of_date: date
) -> DataFrame:
    """Evaluate each rule condition explicitly in SQL. Intentionally shares no code with the optimized matcher."""
    return vehicles.sparkSession.sql(
        """
        SELECT DISTINCT v.vin, r.part_number, v.market_code, r.fitment_position,
               r.rule_id AS matched_rule_id, r.rule_version AS matched_rule_version
        FROM {rules} r
        JOIN (SELECT DISTINCT part_number FROM {parts} WHERE is_active) p ON p.part_number = r.part_number
        JOIN {vehicles} v ON v.model_type = r.model_type
        WHERE r.is_active AND r.valid_from <= DATE {day} AND (r.valid_to < DATE {day}) IS NOT TRUE
          AND (r.bm_type IS NULL OR r.bm_type = v.bm_type)
          AND (r.br_type IS NULL OR r.br_type = v.br_type)
          AND (r.market_code IS NULL OR r.market_code = v.market_code)
          AND coalesce(array_size(array_intersect(r.required_options, v.installed_options)), 0)
              = coalesce(array_size(array_distinct(r.required_options)), 0)
        """,
        parts=parts,
        vehicles=vehicles,
        rules=spread(rules.distinct()),
        day=as_of_date.isoformat(),
    )


def match_differences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the match keys found on only one side (null-safe), flagged with ``in_left`` and ``in_right``."""
    return compare_key_presence(
        left, right, MATCH_KEY, deal_by=("vin", "market_code")
    ).filter("in_left <> in_right")


def compare_matches(
    space: CandidateSpace, optimized: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Return a one-row report with the :data:`RECONCILIATION_COLUMNS` and ``pair_checksum``."""
    counts = compare_key_presence(optimized, baseline, MATCH_KEY).selectExpr(
        f"count(DISTINCT IF(in_left, struct({', '.join(FITMENT_KEY)}), NULL)) AS unique_vehicle_part_match_count",
        "count_if(in_left) AS optimized_match_count",
        "count_if(in_right) AS baseline_match_count",
        "count_if(NOT in_left) AS baseline_only_mismatch_count",
        "count_if(NOT in_right) AS optimized_only_mismatch_count",
        *[f"{value}L AS {name}" for name, value in vars(space).items()],
    )
    return _with_reduction(counts).select(*RECONCILIATION_COLUMNS, "pair_checksum")


def reconcile_matchers(
    parts: DataFrame,
    vehicles: DataFrame,
    rules: DataFrame,
    as_of_date: date,
    max_candidate_pairs: int = MAX_CANDIDATE_PAIRS,
) -> DataFrame:
    """Run both matchers on a bounded input and return the :func:`compare_matches` report."""
    space = check_candidate_pairs(parts, vehicles, max_candidate_pairs)
    inputs = (parts, vehicles, rules, as_of_date)
    return compare_matches(
        space, resolve_applicability(*inputs), _evaluate_rules_directly(*inputs)
    )


def assert_no_mismatches(report: DataFrame) -> dict:
    """Return the reconciliation report as a dict, or raise :class:`MatcherMismatch` if it has mismatches."""
    counts = report.first().asDict()
    if (
        counts["baseline_only_mismatch_count"] + counts["optimized_only_mismatch_count"]
        > 0
    ):
        raise MatcherMismatch(
            f"The keyed and the exhaustive matcher disagree: {counts}"
        )
    return counts


def candidate_reduction(
    parts: DataFrame, vehicles: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return a one-row summary comparing the number of matches with the number of candidate vehicle-part pairs."""
    match_counts = matches.selectExpr(
        "count(*) AS match_count",
        f"count(DISTINCT struct({', '.join(FITMENT_KEY)})) AS unique_vehicle_part_match_count",
    )
    counts = (
        summarize_candidate_pairs(parts, vehicles)
        .drop("pair_checksum")
        .unionByName(match_counts, allowMissingColumns=True)
    )
    return _with_reduction(
        counts.agg(*[F.max(name).alias(name) for name in counts.columns])
    )


def _with_reduction(counts: DataFrame) -> DataFrame:
    reduction = reduction_pct(
        "unique_vehicle_part_match_count", "naive_candidate_pairs"
    )
    return counts.withColumn("candidate_reduction_pct", reduction)


def audit_decisions(
    decisions: DataFrame,
    parts: DataFrame,
    vehicles: DataFrame,
    rules: DataFrame,
    as_of_date: date,
) -> DataFrame:
    """Compare a trusted system's decisions (``trusted_fits`` per vehicle, part and market) with the rules.

    Returns the mismatched decisions. ``reason`` gives the first check that failed, or states that
    the rules match, and ``rule_id`` identifies the closest rule, if any.

    The audit is bidirectional. If the rules produce a fitment for a VIN that the trusted system lists,
    but it has no decision for that fitment, the reason is ``not_in_trusted`` and ``trusted_fits`` is null.
    """
    valid_decisions = (
        decisions.filter("trusted_fits IS NOT NULL")
        .select(*FITMENT_KEY, "trusted_fits")
        .distinct()
    )
    audited_vehicles = null_safe_join(
        vehicles, decisions.select("vin").distinct(), ["vin"], "left_semi"
    )
    flagged_rules = rules.withColumn(
        "in_force", F.coalesce(valid_on(as_of_date), F.lit(False))
    )
    has_options = options_satisfied("required_options", "installed_options")
    closest_rules = (
        find_candidate_matches(
            flagged_rules, audited_vehicles, ["part_number", "rule_id", "in_force"]
        )
        .groupBy(*FITMENT_KEY)
        .agg(
            F.min(
                F.struct(
                    (~has_options).alias("lacks_option"),
                    F.expr("NOT in_force AS lapsed"),
                    "rule_id",
                )
            )
        )
        .toDF(*FITMENT_KEY, "closest")
    )
    part_status = parts.groupBy("part_number").agg(
        F.expr("bool_or(is_active IS TRUE) AS part_is_active")
    )
    rule_only_matches = null_safe_join(
        closest_rules.filter("NOT (closest.lacks_option OR closest.lapsed)"),
        valid_decisions,
        FITMENT_KEY,
        "left_anti",
    )
    comparison = null_safe_join(
        valid_decisions, closest_rules, FITMENT_KEY, "left"
    ).unionByName(rule_only_matches, allowMissingColumns=True)
    with_part_status = null_safe_join(comparison, part_status, ["part_number"], "left")
    return (
        with_exists_flag(
            with_part_status, vehicles, ["vin", "market_code"], "vehicle_is_known"
        )
        .selectExpr(
            *FITMENT_KEY,
            "trusted_fits",
            """CASE WHEN NOT vehicle_is_known THEN 'unknown_vehicle'
                    WHEN part_is_active IS NULL THEN 'unknown_part'
                    WHEN NOT part_is_active THEN 'inactive_part'
                    WHEN closest IS NULL THEN 'no_rule_for_vehicle'
                    WHEN closest.lacks_option THEN 'missing_option'
                    WHEN closest.lapsed THEN 'rule_not_in_force'
                    WHEN trusted_fits IS NULL THEN 'not_in_trusted'
                    ELSE 'rule_fits' END AS reason""",
            "closest.rule_id",
        )
        .filter("trusted_fits <> (reason = 'rule_fits') OR reason = 'not_in_trusted'")
    )
