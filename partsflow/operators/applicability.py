"""Applicability views: changes over time, rule precedence and part coverage per vehicle."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.functions.dates import valid_on
from partsflow.functions.digests import row_digest
from partsflow.functions.fitment import (
    match_tier_name,
    missing_options,
    format_option_set,
    options_satisfied,
)
from partsflow.operators.joins import with_hash_join_hint, null_safe_join
from partsflow.operators.matching import (
    FITMENT_KEY,
    MATCH_KEY,
    RULE_CONDITIONS,
    RULE_TRACE,
    TRACE_NAMES,
    active_parts,
    find_candidate_matches,
    match,
    rules_for_parts,
    filter_effective_rules,
)
from partsflow.operators.spans import to_day_spans, merge_spans, span_bound_to_date


def most_specific_match(active_rules: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return the highest-precedence rule and the candidate count for each vehicle, part and position.

    Rules are ranked by most specific match tier (``lane``), then latest start date, lowest rule id
    and lowest version.
    """
    # Pack the tier and start date into one number so that the large first aggregation avoids a sort.
    precedence = "shiftleft(CAST(lane AS long), 33) - unix_date(valid_from)"
    return (
        match(active_rules, vehicles, [*RULE_TRACE, "valid_from"])
        .withColumnsRenamed(TRACE_NAMES)
        .groupBy(*MATCH_KEY)
        .agg(F.expr(f"min({precedence}) AS precedence"), F.expr("min(lane) AS lane"))
        .groupBy(*FITMENT_KEY, "fitment_position")
        .agg(
            F.expr(
                "min(struct(precedence, matched_rule_id, matched_rule_version, lane)) AS winner"
            ),
            F.expr("count(*) AS candidate_count"),
        )
        .select(
            *FITMENT_KEY,
            "fitment_position",
            match_tier_name("winner.lane").alias("lane"),
            "winner.matched_rule_id",
            "winner.matched_rule_version",
            "candidate_count",
        )
    )


def applicability_between_dates(
    parts: DataFrame,
    vehicles: DataFrame,
    rules: DataFrame,
    from_date: date,
    to_date: date,
) -> DataFrame:
    """Return the matches ``added`` or ``removed`` on ``to_date`` compared with ``from_date``.

    ``fit_changed`` is true when a part starts or stops fitting, and false when only its rule or position
    changes. Both dates are matched in one pass, and only for parts with a rule that starts or expires.
    """
    validity_flags = {"was": valid_on(from_date), "becomes": valid_on(to_date)}
    flagged_rules = rules.withColumns(
        {
            name: F.coalesce(condition, F.lit(False))
            for name, condition in validity_flags.items()
        }
    )
    changed_rules = rules_for_parts(
        flagged_rules.filter("was <> becomes"), active_parts(parts)
    )
    affected_rules = rules_for_parts(
        flagged_rules.filter("was OR becomes"), changed_rules
    )
    matches = (
        match(affected_rules, vehicles, [*RULE_TRACE, *validity_flags])
        .withColumnsRenamed(TRACE_NAMES)
        .groupBy(*MATCH_KEY)
        .agg(F.expr("bool_or(was) AS was"), F.expr("bool_or(becomes) AS becomes"))
    )
    fitment_changes = matches.groupBy(*FITMENT_KEY).agg(
        F.expr("bool_or(was) <> bool_or(becomes) AS fit_changed")
    )
    return null_safe_join(
        matches.filter("was <> becomes"), fitment_changes, FITMENT_KEY
    ).selectExpr(
        *MATCH_KEY, "IF(becomes, 'added', 'removed') AS change_kind", "fit_changed"
    )


def dated_fitments(
    parts: DataFrame,
    vehicles: DataFrame,
    rules: DataFrame,
    vehicle_columns: Sequence[str] = (),
) -> DataFrame:
    """Return fitments across all dates with their validity spans and ``vehicle_columns``. Spans may overlap.

    Consecutive rule versions with identical conditions are merged before matching.
    """
    group_columns = ["part_number", *RULE_CONDITIONS]
    spans = merge_spans(
        to_day_spans(rules_for_parts(rules, active_parts(parts)), *group_columns),
        group_columns,
    )
    matches = match(
        spans, vehicles, ["part_number", "first", "last"], ["vin", *vehicle_columns]
    )
    return matches.select(*FITMENT_KEY, "first", "last", *vehicle_columns)


def fitment_periods(
    parts: DataFrame, vehicles: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the contiguous periods in which each part fits each vehicle. ``fit_to`` is null if open-ended."""
    return merge_spans(dated_fitments(parts, vehicles, rules), FITMENT_KEY).select(
        *FITMENT_KEY,
        span_bound_to_date("first").alias("fit_from"),
        span_bound_to_date("last").alias("fit_to"),
    )


def vehicle_part_coverage(active_rules: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return each vehicle's matching parts as a sorted, comma-separated list, which is empty if none match."""
    matches = match(active_rules, vehicles, ["part_number", "fitment_position"])
    return (
        matches.unionByName(
            vehicles.select("vin", "market_code"), allowMissingColumns=True
        )
        .groupBy("vin", "market_code")
        .agg(
            F.collect_set("part_number").alias("parts"),
            F.collect_set("fitment_position").alias("positions"),
        )
        .selectExpr(
            "vin",
            "market_code",
            "CAST(size(parts) AS long) AS part_count",
            "CAST(size(positions) AS long) AS position_count",
            "array_join(sort_array(parts), ',') AS part_numbers",
        )
    )


def vehicle_configurations(active_rules: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return each distinct vehicle configuration with its vehicle count and matching part count.

    Each configuration is matched once, regardless of how many vehicles share it.
    """
    config_columns = ("market_code", "model_type", "bm_type", "br_type", "option_codes")
    keyed_vehicles = vehicles.withColumn(
        "option_codes", format_option_set("installed_options")
    ).withColumn("build", row_digest(*config_columns))
    vehicle_counts = keyed_vehicles.groupBy("build", *config_columns).agg(
        F.count_distinct("vin").alias("vehicle_count")
    )
    part_counts = (
        match(active_rules, keyed_vehicles, ["part_number"], ["build"])
        .groupBy("build")
        .agg(F.count_distinct("part_number").alias("part_count"))
    )
    return vehicle_counts.join(part_counts, "build", "left").selectExpr(
        *config_columns, "vehicle_count", "coalesce(part_count, 0L) AS part_count"
    )


def option_near_misses(active_rules: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Count the vehicles that are exactly one option short of fitting a part, by market, part and missing option."""
    option_columns = ("required_options", "installed_options")
    match_results = (
        find_candidate_matches(active_rules, vehicles, ["part_number"])
        .select(
            *FITMENT_KEY,
            F.when(
                ~options_satisfied(*option_columns), missing_options(*option_columns)
            ).alias("missing"),
        )
        .filter("missing IS NULL OR size(missing) = 1")
        .groupBy(*FITMENT_KEY, F.get("missing", 0).alias("missing_option"))
        .agg(F.expr("bool_or(missing IS NULL) AS fits"))
    )
    return (
        null_safe_join(
            match_results.filter("NOT fits"),
            match_results.filter("fits").select(*FITMENT_KEY),
            FITMENT_KEY,
            "left_anti",
        )
        .groupBy("market_code", "part_number", "missing_option")
        .agg(F.count("*").alias("vehicle_count"))
    )


def apply_exclusions(
    matches: DataFrame, vehicles: DataFrame, exclusions: DataFrame, as_of_date: date
) -> DataFrame:
    """Flag matches covered by an exclusion effective on ``as_of_date``, recording its id in ``excluded_by``.

    Exclusions use the same schema and matching logic as fitment rules. An exclusion with a null position
    applies to every position. Excluded rows are kept with ``is_applicable`` set to false for auditing.
    """
    matched_exclusions = (
        match(
            filter_effective_rules(exclusions, as_of_date),
            vehicles,
            ["part_number", "fitment_position", "rule_id"],
        )
        .groupBy(*FITMENT_KEY, "fitment_position")
        .agg(F.min("rule_id").alias("rule_id"))
        .groupBy(*FITMENT_KEY)
        .agg(
            F.expr(
                "collect_list(struct(fitment_position AS position, rule_id)) AS withdrawals"
            )
        )
    )
    position_filter_expr = "filter(withdrawals, one -> one.position IS NULL OR one.position = fitment_position)"
    return (
        null_safe_join(
            matches, with_hash_join_hint(matched_exclusions), FITMENT_KEY, "left"
        )
        .withColumn("excluded_by", F.expr(f"array_min({position_filter_expr}.rule_id)"))
        .withColumn("is_applicable", F.expr("is_applicable AND excluded_by IS NULL"))
        .select(*matches.columns, "excluded_by")
    )
