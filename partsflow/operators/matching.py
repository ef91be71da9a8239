"""Match parts to vehicles using fitment rules.

A rule matches a vehicle when the model types are equal, each of the rule's BM, BR and market is null or
equal to the vehicle's, and every required option is installed. String comparisons are exact, and no rule
takes precedence over another.

A "null or equal" predicate cannot be used as a join key. Each vehicle is therefore exploded into one
lookup key per match tier (the ``lane`` column), with the tier's wildcard codes set to empty strings, so
a single equi-join covers all four tiers. For large inputs, only the distinct variants (model type, BM
and BR) are exploded, and each vehicle is then joined once to its variant's rules.
"""

import logging
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partsflow.functions.dates import valid_on
from partsflow.functions.fitment import (
    MATCH_TIERS,
    match_tier_name,
    match_tier_index,
    market_in_scope,
    options_or_empty,
    options_satisfied,
    options_satisfied_sql,
)
from partsflow.operators.joins import (
    ROWS_PER_TASK,
    is_small,
    null_safe_join,
    spread,
    tiled_join,
)
from partsflow.sources.schemas import require_columns
from partsflow.sources.scratch import materialize

log = logging.getLogger(__name__)

FITMENT_KEY = ("vin", "part_number", "market_code")
MATCH_KEY = (
    *FITMENT_KEY,
    "fitment_position",
    "matched_rule_id",
    "matched_rule_version",
)
RULE_KEY = ("rule_id", "rule_version", "fitment_position")
RULE_TRACE = ("part_number", *RULE_KEY)
TRACE_NAMES = {"rule_id": "matched_rule_id", "rule_version": "matched_rule_version"}
VEHICLE_CODES = ("model_type", "bm_type", "br_type", "market_code")
RULE_CONDITIONS = (*VEHICLE_CODES, "required_options")

# With broadcast_rules set, the rules are measured and broadcast only if they are within this limit.
MAX_BROADCAST_BYTES = 512 * 2**20

_LOOKUP_KEY = ["model_type", "lane", "bm_key", "br_key"]
_VARIANT_KEY = ["model_type", "variant"]

# Expansion factor: per-variant rules compress so well that they are far larger in memory than on disk.
_UNPACKING = 16


def active_parts(parts: DataFrame) -> DataFrame:
    """Return the distinct part numbers that have an active row."""
    require_columns(parts, "parts_master")
    return (
        parts.filter("is_active AND part_number IS NOT NULL")
        .select("part_number")
        .distinct()
    )


def filter_effective_rules(rules: DataFrame, as_of_date: date) -> DataFrame:
    require_columns(rules, "fitment_rules")
    return rules.filter(valid_on(as_of_date))


def rules_for_parts(rules: DataFrame, parts: DataFrame) -> DataFrame:
    return null_safe_join(
        rules, parts.select("part_number").distinct(), ["part_number"], "left_semi"
    )


def get_active_rules(parts: DataFrame, rules: DataFrame, as_of_date: date) -> DataFrame:
    """Return the rules effective on ``as_of_date`` whose part is active."""
    return rules_for_parts(
        filter_effective_rules(rules, as_of_date), active_parts(parts)
    )


def with_match_tier(rules: DataFrame) -> DataFrame:
    """Add each rule's match tier name as the ``lane`` column."""
    return rules.withColumn("lane", match_tier_name(match_tier_index()))


def build_rule_lookup(
    rules: DataFrame, columns: Sequence[str] = RULE_TRACE
) -> DataFrame:
    """Build a deduplicated lookup table with each rule's join key, match conditions and ``columns``."""
    return (
        rules.filter("model_type IS NOT NULL")
        .select(
            *columns,
            "model_type",
            match_tier_index().alias("lane"),
            F.expr("coalesce(bm_type, '') AS bm_key"),
            F.expr("coalesce(br_type, '') AS br_key"),
            F.expr("market_code AS rule_market"),
            options_or_empty("required_options").alias("required_options"),
        )
        .distinct()
    )


def find_candidate_matches(
    rules: DataFrame,
    vehicles: DataFrame,
    rule_columns: Sequence[str] = RULE_TRACE,
    vehicle_columns: Sequence[str] = ("vin",),
    broadcast_rules: bool = False,
) -> DataFrame:
    """Return the rule-vehicle pairs that match on model type, BM, BR and market.

    Each pair has the requested columns, its match tier index (``lane``), the vehicle's ``market_code``
    and both option lists. Both sides are deduplicated first to limit join fan-out.
    A side is broadcast only if it is small enough; otherwise both are shuffled, with skewed keys split.
    """
    rule_lookup = build_rule_lookup(rules, rule_columns)
    builds = _distinct_builds(vehicles, vehicle_columns)
    if is_small(rule_lookup) or (broadcast_rules and _is_broadcastable(rule_lookup)):
        # Repartition a small input, which Spark would otherwise process in one task despite the join fan-out.
        if is_small(builds):
            builds = spread(builds, *(vehicle_columns or VEHICLE_CODES), "market_code")
        pairs = _explode_lookup_keys(builds).join(F.broadcast(rule_lookup), _LOOKUP_KEY)
    elif is_small(builds, copies=len(MATCH_TIERS)):
        # The semi join is pushed down to the rules scan, so only rules with a matching key are shuffled.
        exploded_builds = F.broadcast(_explode_lookup_keys(builds))
        pairs = exploded_builds.join(
            rule_lookup.join(exploded_builds, _LOOKUP_KEY, "left_semi"), _LOOKUP_KEY
        )
    else:
        builds = materialize(_with_variant_key(builds))
        pairs = tiled_join(
            builds,
            materialize(_rules_by_variant(rule_lookup, builds).drop("build_count")),
            _VARIANT_KEY,
        )
    return pairs.filter(market_in_scope("rule_market", "market_code")).select(
        *vehicle_columns,
        *rule_columns,
        "market_code",
        "lane",
        "required_options",
        "installed_options",
    )


def _distinct_builds(vehicles: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        vehicles.filter("model_type IS NOT NULL")
        .select(*columns, *VEHICLE_CODES, "installed_options")
        .distinct()
    )


def _with_variant_key(builds: DataFrame) -> DataFrame:
    """Combine BM and BR into a single null-safe join key."""
    return builds.selectExpr(
        "* EXCEPT (bm_type, br_type)", "array(bm_type, br_type) AS variant"
    )


def _rules_by_variant(rule_lookup: DataFrame, builds: DataFrame) -> DataFrame:
    """Join each distinct variant in ``builds``, with its ``build_count``, to its matching rules."""
    variants = materialize(
        builds.groupBy(*_VARIANT_KEY).agg(F.expr("count(*) AS build_count"))
    )
    exploded_variants = _explode_lookup_keys(
        variants.selectExpr("*", "variant[0] AS bm_type", "variant[1] AS br_type")
    )
    if is_small(rule_lookup):
        pairs = exploded_variants.join(F.broadcast(rule_lookup), _LOOKUP_KEY)
    else:
        pairs = tiled_join(exploded_variants, materialize(rule_lookup), _LOOKUP_KEY)
    return pairs.drop("bm_key", "br_key")


def _explode_lookup_keys(vehicles: DataFrame) -> DataFrame:
    """Explode each vehicle into one lookup key per match tier. A key that needs a missing code is null and never joins."""
    return vehicles.selectExpr(
        "*", f"explode(sequence(0, {len(MATCH_TIERS) - 1})) AS lane"
    ).selectExpr(
        "* EXCEPT (bm_type, br_type)",
        "IF(lane < 2, bm_type, '') AS bm_key",
        "IF(lane % 2 = 0, br_type, '') AS br_key",
    )


def _is_broadcastable(rules: DataFrame) -> bool:
    size_bytes = (
        rules.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if size_bytes > MAX_BROADCAST_BYTES:
        log.warning(
            "The rules were flagged as small but take %d bytes, so they are shuffled instead",
            size_bytes,
        )
    return size_bytes <= MAX_BROADCAST_BYTES


def match(
    rules: DataFrame,
    vehicles: DataFrame,
    rule_columns: Sequence[str] = RULE_TRACE,
    vehicle_columns: Sequence[str] = ("vin",),
    broadcast_rules: bool = False,
) -> DataFrame:
    """Filter :func:`find_candidate_matches` to the pairs whose required options are installed.

    The result may contain duplicates. Effective dates are not checked.
    """
    candidates = find_candidate_matches(
        rules, vehicles, rule_columns, vehicle_columns, broadcast_rules
    )
    option_columns = ("required_options", "installed_options")
    return candidates.filter(options_satisfied(*option_columns)).drop(*option_columns)


def distinct_matches(
    rules: DataFrame,
    vehicles: DataFrame,
    rule_columns: Sequence[str] = RULE_TRACE,
    vehicle_columns: Sequence[str] = ("vin",),
    broadcast_rules: bool = False,
    few_vehicles: bool = False,
) -> DataFrame:
    """Return the distinct ``vehicle_columns``, market and ``rule_columns`` of :func:`match`.

    Matches far outnumber vehicles and rules, so deduplication happens before the join to avoid shuffling them.
    A variant's rules that would produce the same row are grouped into one row with a list of alternative
    conditions, after which only vehicles with multiple builds can produce duplicates. Set ``few_vehicles``
    to skip this optimization when ``vehicles`` is small but its size cannot be estimated.
    """
    output_columns = [*vehicle_columns, "market_code", *rule_columns]
    if few_vehicles or is_small(vehicles):
        return (
            match(rules, vehicles, rule_columns, vehicle_columns, broadcast_rules)
            .select(*output_columns)
            .distinct()
        )
    builds = materialize(
        _with_variant_key(_flag_multi_build_vehicles(vehicles, vehicle_columns))
    )
    grouped_rules = materialize(
        _rules_by_variant(build_rule_lookup(rules, rule_columns), builds)
        # Partition by variant so the grouped rules compress well and can be counted without a large shuffle.
        .repartition(*_VARIANT_KEY)
        .groupBy(*_VARIANT_KEY, "build_count", *rule_columns)
        .agg(
            F.expr("collect_list(struct(rule_market, required_options)) AS conditions")
        )
    )
    num_tasks = (
        grouped_rules.agg(F.sum("build_count")).first()[0] or 0
    ) // ROWS_PER_TASK
    grouped_rules = grouped_rules.drop("build_count")
    if is_small(grouped_rules, copies=_UNPACKING) or (
        broadcast_rules and _is_broadcastable(grouped_rules)
    ):
        num_tasks = max(num_tasks, builds.sparkSession.sparkContext.defaultParallelism)
        pairs = builds.repartition(num_tasks, *builds.columns).join(
            F.broadcast(grouped_rules), _VARIANT_KEY
        )
    else:
        pairs = tiled_join(builds, grouped_rules, _VARIANT_KEY, min_tasks=num_tasks)
    matches = pairs.filter(_any_condition_holds())
    multi_build_matches = (
        matches.filter("may_repeat").select(*output_columns).distinct()
    )
    return (
        matches.filter("NOT may_repeat")
        .select(*output_columns)
        .union(multi_build_matches)
    )


def _flag_multi_build_vehicles(
    vehicles: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate builds and set ``may_repeat`` for vehicles that have more than one.

    Requires one shuffle by vehicle and market, or none if an upstream join already partitioned the rows that way.
    """
    build_columns = ["model_type", "bm_type", "br_type", "installed_options"]
    vehicle_window = Window.partitionBy(*columns, "market_code").orderBy(*build_columns)
    total_rows = F.count("*").over(
        vehicle_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    build_rank = F.rank().over(vehicle_window)
    is_first = (F.row_number().over(vehicle_window) == build_rank).alias("is_first")
    may_repeat = (
        (build_rank > 1) | (F.count("*").over(vehicle_window) < total_rows)
    ).alias("may_repeat")
    flagged_builds = vehicles.filter("model_type IS NOT NULL").select(
        *columns, "market_code", *build_columns, is_first, may_repeat
    )
    return flagged_builds.filter("is_first").drop("is_first")


def _any_condition_holds() -> Column:
    """Build a predicate that is true if the vehicle satisfies any entry in ``conditions``.

    Most rule groups have a single condition, which is checked without iterating over the array.
    """

    def build_predicate(condition: str) -> str:
        in_market = (
            f"{condition}.rule_market IS NULL OR {condition}.rule_market = market_code"
        )
        return f"({in_market}) AND {options_satisfied_sql(f'{condition}.required_options', 'installed_options')}"

    return F.expr(
        f"{build_predicate('conditions[0]')} OR size(conditions) > 1 AND exists(conditions, one -> {build_predicate('one')})"
    )


def traced_matches(
    rules: DataFrame, vehicles: DataFrame, broadcast_rules: bool = False
) -> DataFrame:
    """Return the :data:`MATCH_KEY` columns of every match. The result may contain duplicates."""
    return (
        match(rules, vehicles, broadcast_rules=broadcast_rules)
        .withColumnsRenamed(TRACE_NAMES)
        .select(*MATCH_KEY)
    )


def union_matches(*match_sets: DataFrame) -> DataFrame:
    """Union the match sets and return one applicability row per distinct match key."""
    return _to_applicability_rows(
        reduce(
            DataFrame.union, [matches.select(*MATCH_KEY) for matches in match_sets]
        ).distinct()
    )


def _to_applicability_rows(matches: DataFrame) -> DataFrame:
    return matches.selectExpr(
        *FITMENT_KEY, "fitment_position", "true AS is_applicable", *TRACE_NAMES.values()
    )


def match_single_tier(rules: DataFrame, vehicles: DataFrame, tier: str) -> DataFrame:
    """Compute applicability using only the rules in the given match tier."""
    if tier not in MATCH_TIERS:
        raise ValueError(f"Unknown lane {tier!r}; choose from {', '.join(MATCH_TIERS)}")
    return union_matches(
        traced_matches(
            rules.filter(match_tier_index() == MATCH_TIERS.index(tier)), vehicles
        )
    )


def resolve_applicability(
    parts: DataFrame,
    vehicles: DataFrame,
    fitment_rules: DataFrame,
    as_of_date: date,
    broadcast_rules: bool = False,
) -> DataFrame:
    """Return one row per vehicle, part, market, position and matching active rule.

    Rules are broadcast whenever their files are small. ``broadcast_rules`` hints that the active rules are
    small even though the files are large. The size is verified, and the hint never changes the result.
    """
    require_columns(vehicles, "vehicles")
    matches = distinct_matches(
        get_active_rules(parts, fitment_rules, as_of_date),
        vehicles,
        broadcast_rules=broadcast_rules,
    )
    return _to_applicability_rows(matches.withColumnsRenamed(TRACE_NAMES))


def distinct_fitments(applicability: DataFrame) -> DataFrame:
    """Deduplicate applicable rows across positions and rules to one row per vehicle, part and market."""
    return applicability.filter("is_applicable").select(*FITMENT_KEY).distinct()


def resolve_fitments(
    parts: DataFrame, vehicles: DataFrame, fitment_rules: DataFrame, as_of_date: date
) -> DataFrame:
    """Compute the :func:`distinct_fitments` of :func:`resolve_applicability` without tracking rule lineage."""
    require_columns(vehicles, "vehicles")
    rules = get_active_rules(parts, fitment_rules, as_of_date)
    return distinct_matches(rules, vehicles, ["part_number"]).select(*FITMENT_KEY)
