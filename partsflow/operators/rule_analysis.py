"""Rule catalog analysis: coverage per match tier and rule, and unmatched, redundant or conflicting rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.functions.digests import row_digest, set_digest
from partsflow.functions.fitment import (
    MATCH_TIERS,
    match_tier_name,
    match_tier_index,
    normalize_options,
    options_satisfied,
)
from partsflow.operators.joins import null_safe_join, tiled_join
from partsflow.operators.matching import (
    RULE_CONDITIONS,
    RULE_KEY,
    RULE_TRACE,
    VEHICLE_CODES,
    match,
)
from partsflow.operators.ordering import with_window_columns
from partsflow.operators.spans import to_day_spans, merge_spans, span_bound_to_date
from partsflow.sources.scratch import materialize

_WILDCARD_CODES = VEHICLE_CODES[1:]


def profile_match_tiers(active_rules: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Count rules, parts, matches and vehicles per match tier (``lane``). A match found in two tiers counts in both."""
    rule_counts = active_rules.groupBy(match_tier_index().alias("lane")).agg(
        F.count("*").alias("rule_rows"),
        F.count_distinct("part_number").alias("part_count"),
    )
    match_counts = (
        match(active_rules, vehicles)
        .distinct()
        .groupBy("lane")
        .agg(
            F.count("*").alias("match_count"),
            F.count_distinct("vin").alias("vehicle_count"),
        )
    )
    tiers = vehicles.sparkSession.range(len(MATCH_TIERS), numPartitions=1).selectExpr(
        "CAST(id AS int) AS lane"
    )
    profile = (
        tiers.join(rule_counts, "lane", "left")
        .join(match_counts, "lane", "left")
        .fillna(0)
    )
    return profile.withColumn("lane", match_tier_name("lane"))


def expand_wildcards(
    rows: DataFrame, code_columns: Sequence[str] = _WILDCARD_CODES
) -> DataFrame:
    """Explode each row into every combination of exact value and null wildcard across ``code_columns``."""
    for column in code_columns:
        rows = rows.withColumn(
            column, F.expr(f"explode(array_distinct(array({column}, NULL)))")
        )
    return rows


def rule_reach(active_rules: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Count the vehicles each rule matches. For unmatched rules, ``blocked_by`` is the first failing condition.

    Conditions apply cumulatively, in the order model type, BM, BR, market, options. Each prefix of
    the code conditions is checked with a lookup against the distinct vehicle codes.
    """
    vehicle_counts = (
        match(active_rules, vehicles, RULE_KEY)
        .groupBy(*RULE_KEY)
        .agg(F.count_distinct("vin").alias("reached"))
    )
    codes = vehicles.filter("model_type IS NOT NULL").select(*VEHICLE_CODES).distinct()
    satisfiable = expand_wildcards(codes).distinct().withColumn("is_met", F.lit(True))
    condition_prefixes = active_rules.selectExpr(
        "*", f"explode(sequence(1, {len(VEHICLE_CODES)})) AS step"
    ).selectExpr(
        *RULE_KEY,
        "step",
        *[
            f"IF(step > {index}, {code}, NULL) AS {code}"
            for index, code in enumerate(VEHICLE_CODES)
        ],
    )
    steps_passed = (
        null_safe_join(condition_prefixes, satisfiable, VEHICLE_CODES, "left")
        .groupBy(*RULE_KEY)
        .agg(F.expr("max(IF(is_met, step, 0)) AS steps_passed"))
    )
    return null_safe_join(steps_passed, vehicle_counts, RULE_KEY, "left").select(
        *RULE_KEY,
        F.expr("coalesce(reached, 0L) AS vehicle_count"),
        F.when(
            F.isnull("reached"), F.get(F.lit(list(RULE_CONDITIONS)), "steps_passed")
        ).alias("blocked_by"),
    )


def find_redundant_rules(active_rules: DataFrame) -> DataFrame:
    """Return the rules covered by another rule for the same part and position with equal or broader conditions.

    If two rules have identical conditions (``terms``), only the lower id covers the other. To avoid
    a self-join on rules, only distinct terms are compared. Rule ids with the same set of terms are
    grouped into a ``family``, and covering ids are counted from family sizes and the rule's rank in each.
    """
    term_columns = ["part_number", "fitment_position", *RULE_CONDITIONS]
    rules = materialize(
        active_rules.filter("model_type IS NOT NULL")
        .withColumn("required_options", normalize_options("required_options"))
        .select(
            "rule_id",
            "rule_version",
            *term_columns,
            row_digest(*term_columns).alias("terms"),
        )
        .distinct()
    )
    member_key = ["part_number", "fitment_position", "rule_id"]
    rule_terms = rules.select(*member_key, "terms").distinct()
    members = rule_terms.groupBy(*member_key).agg(set_digest("terms").alias("family"))
    family_terms = (
        null_safe_join(rule_terms, members, member_key)
        .selectExpr("family", "terms AS wider_terms")
        .distinct()
    )

    subsuming_terms = null_safe_join(
        _find_subsuming_terms(rules.select("terms", *term_columns).distinct()),
        family_terms,
        ["wider_terms"],
    )
    covering_families = (
        null_safe_join(rules.select(*RULE_TRACE, "terms"), subsuming_terms, ["terms"])
        .groupBy(*RULE_TRACE, "family")
        .agg(F.expr("bool_or(terms <> wider_terms) AS is_wider"))
    )
    return (
        _covering_members(covering_families, members.select("family", "rule_id"))
        .filter("covering_ids > 0")
        .groupBy(*RULE_KEY, "part_number")
        .agg(
            F.min("lowest_covering_id").alias("covered_by"),
            F.sum("covering_ids").alias("covering_rule_count"),
        )
    )


def _find_subsuming_terms(terms: DataFrame) -> DataFrame:
    """Pair each distinct ``terms`` value with all ``wider_terms`` that subsume it, including itself.

    Terms are indexed by their codes and their least frequent option within the part and position (empty
    if they require none). This keeps false-positive candidates low, and a tiled join handles any remaining skew.
    """
    position_key = ["part_number", "fitment_position"]
    option_arrays_sql = "transform(required_options, code -> array(code))"
    exploded_terms = terms.withColumn(
        "lead",
        F.expr(
            f"explode(array_append({option_arrays_sql}, CAST(array() AS array<string>)))"
        ),
    )
    lookup_key = row_digest(*position_key, *VEHICLE_CODES, "lead").alias("lookup")
    option_counts = exploded_terms.groupBy(*position_key, "lead").agg(
        F.expr("count(*) AS uses")
    )
    term_index = (
        null_safe_join(
            exploded_terms.filter("size(lead) = least(size(required_options), 1)"),
            option_counts,
            [*position_key, "lead"],
        )
        .groupBy("terms", "required_options")
        .agg(F.min(F.struct("uses", lookup_key)).alias("rarest"))
        .selectExpr(
            "rarest.lookup", "required_options AS wider_options", "terms AS wider_terms"
        )
    )
    probes = expand_wildcards(exploded_terms).select(
        lookup_key, "required_options", "terms"
    )
    is_option_subset = options_satisfied("wider_options", "required_options")
    return (
        tiled_join(probes, materialize(term_index), ["lookup"])
        .filter(is_option_subset)
        .select("terms", "wider_terms")
    )


def _covering_members(covering_families: DataFrame, members: DataFrame) -> DataFrame:
    """Return the number of covering rule ids and the lowest one, per rule and family.

    In a family with strictly broader terms, every member except the rule itself covers it. In a
    family with identical terms, only members with a lower id do.
    """
    combined = covering_families.withColumn("is_member", F.lit(0)).unionByName(
        members.withColumn("is_member", F.lit(1)), allowMissingColumns=True
    )
    rule_ids = combined.groupBy("family", "rule_id").agg(
        F.max("is_member").alias("is_member")
    )
    ranked = with_window_columns(
        rule_ids, ["family"], ["rule_id"], running_sum={"members_up_to": "is_member"}
    )
    family_stats = (
        ranked.filter("is_member = 1")
        .groupBy("family")
        .agg(
            F.expr("count(*) AS family_size"),
            F.expr("min(rule_id) AS lowest_id"),
            F.expr("min(rule_id) FILTER (WHERE members_up_to = 2) AS second_id"),
        )
    )
    joined = null_safe_join(
        null_safe_join(covering_families, ranked, ["family", "rule_id"]),
        family_stats,
        ["family"],
    )
    return joined.selectExpr(
        *RULE_TRACE,
        "IF(is_wider, family_size, members_up_to) - is_member AS covering_ids",
        "IF(lowest_id = rule_id, second_id, lowest_id) AS lowest_covering_id",
    )


def rule_version_conflicts(rules: DataFrame) -> DataFrame:
    """Return version pairs of a rule and position whose validity overlaps, with the first and last day of overlap.

    Two periods overlap if and only if one contains the other's start date. Joining through start
    dates therefore avoids generating pairs of non-overlapping versions.
    """
    keys = ["rule_id", "fitment_position"]
    versioned_rules = rules.filter("rule_version IS NOT NULL")
    periods = merge_spans(
        to_day_spans(versioned_rules, *keys, "rule_version"), [*keys, "rule_version"]
    )
    other_periods = periods.selectExpr(
        *keys, "first AS day", "rule_version AS other_version", "last AS other_last"
    )
    start_days = other_periods.select(*keys, "day").distinct()
    active_periods = null_safe_join(
        periods, start_days, keys, where=F.expr("day >= first AND day <= last")
    )
    return (
        null_safe_join(
            active_periods,
            other_periods,
            [*keys, "day"],
            where=F.expr("rule_version <> other_version"),
        )
        .groupBy(
            *keys,
            F.least("rule_version", "other_version").alias("version_a"),
            F.greatest("rule_version", "other_version").alias("version_b"),
        )
        .agg(
            F.min("day").alias("overlap_from"),
            F.max(F.least("last", "other_last")).alias("overlap_to"),
        )
        .withColumns(
            {name: span_bound_to_date(name) for name in ("overlap_from", "overlap_to")}
        )
    )
