"""Apply rule and vehicle change logs (CDC), build revision history, and compute downstream impact.

For each key, the latest change by event time wins, regardless of arrival order.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.functions.dates import year_end
from partsflow.operators.joins import (
    null_safe_join,
    with_exists_flag,
    compare_key_presence,
)
from partsflow.operators.market import (
    MARKET_PART,
    age_cohorts,
    attach_rates,
    eligible_fleet,
    potential_qty,
)
from partsflow.operators.matching import (
    FITMENT_KEY,
    MATCH_KEY,
    RULE_KEY,
    TRACE_NAMES,
    active_parts,
    get_active_rules,
    match,
    rules_for_parts,
    filter_effective_rules,
    traced_matches,
)
from partsflow.operators.ordering import get_last_per_key, with_window_columns

LOG_COLUMNS = ("change_id", "changed_at", "change_type")
VEHICLE_KEY = ("vin",)

_IS_DELETE = "change_type <=> 'DELETE'"


def get_latest_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest change per key: its data columns, ``last_change_id``, ``last_changed_at`` and ``is_deleted``.

    ``changes`` may be a streaming DataFrame.
    """
    data_columns = [column for column in changes.columns if column not in LOG_COLUMNS]
    return get_last_per_key(changes, key, ["changed_at", "change_id"]).selectExpr(
        *data_columns,
        "change_id AS last_change_id",
        "changed_at AS last_changed_at",
        f"{_IS_DELETE} AS is_deleted",
    )


def with_default_version_columns(snapshot: DataFrame) -> DataFrame:
    """Add null version columns to snapshot rows that have no change history."""
    return snapshot.selectExpr(
        "*",
        "bigint(NULL) AS last_change_id",
        "CAST(NULL AS timestamp_ltz) AS last_changed_at",
    )


class MergeResult(NamedTuple):
    """A table after applying its change log, split into rows ``upserted`` by new changes and ``untouched`` rows."""

    changed_keys: DataFrame
    untouched: DataFrame
    upserted: DataFrame


def apply_change_log(
    snapshot: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    last_processed_id: int | None = None,
) -> MergeResult:
    """Merge a change log into a snapshot. An upsert replaces all rows for its key.

    A key counts as changed if the ID of its latest change is greater than ``last_processed_id``.
    """
    latest_changes = get_latest_changes(changes, key)
    is_new = (
        F.lit(True)
        if last_processed_id is None
        else F.col("last_change_id") > last_processed_id
    )
    upserts = latest_changes.filter("NOT is_deleted")
    never_changed = null_safe_join(
        snapshot, changes.select(*key).distinct(), key, "left_anti"
    )
    return MergeResult(
        changed_keys=latest_changes.filter(is_new).select(*key),
        untouched=never_changed.union(
            upserts.filter(~is_new).select(*snapshot.columns)
        ),
        upserted=upserts.filter(is_new).select(*snapshot.columns),
    )


def filter_newer_changes(
    latest_changes: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep the changes, including deletes, that are newer than the ``stored`` version of their key."""
    stored_versions = stored.filter("last_change_id IS NOT NULL").selectExpr(
        *key, "struct(last_changed_at, last_change_id) AS stored_version"
    )
    is_stale = F.expr("stored_version >= struct(last_changed_at, last_change_id)")
    return null_safe_join(latest_changes, stored_versions, key, "left_anti", is_stale)


def rule_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per rule revision, valid over ``[recorded_from, recorded_to)``."""
    deduplicated = get_last_per_key(changes, [*RULE_KEY, "changed_at"], ["change_id"])
    versioned = with_window_columns(
        deduplicated.withColumn("is_revision", F.expr(f"IF({_IS_DELETE}, 0, 1)")),
        RULE_KEY,
        ["changed_at"],
        following={"recorded_to": "changed_at"},
        running_sum={"revision": "is_revision"},
    )
    return versioned.filter("is_revision = 1").selectExpr(
        "change_id",
        *[column for column in changes.columns if column not in LOG_COLUMNS],
        "CAST(revision AS int) AS revision",
        "changed_at AS recorded_from",
        "recorded_to",
        "recorded_to IS NULL AS is_current",
    )


def applicability_changes(
    stored: DataFrame,
    parts: DataFrame,
    vehicles: MergeResult,
    rules: MergeResult,
    as_of_date: date,
) -> DataFrame:
    """Return the match keys to insert or delete (flagged by ``is_deleted``) to bring ``stored`` up to date.

    Matching is incremental: unchanged vehicles are never matched against unchanged rules.
    """
    changed_rule_keys = rules.changed_keys.withColumnsRenamed(TRACE_NAMES)
    flagged = with_exists_flag(stored, vehicles.changed_keys, VEHICLE_KEY, "by_vehicle")
    affected = with_exists_flag(
        flagged, changed_rule_keys, changed_rule_keys.columns, "by_rule"
    ).filter("by_vehicle OR by_rule")

    active_rules = get_active_rules(
        parts, rules.untouched.union(rules.upserted), as_of_date
    )
    changed_vehicle_matches = traced_matches(active_rules, vehicles.upserted)
    changed_rule_matches = traced_matches(
        get_active_rules(parts, rules.upserted, as_of_date), vehicles.untouched
    )
    return (
        compare_key_presence(
            affected, changed_vehicle_matches.union(changed_rule_matches), MATCH_KEY
        )
        .filter("in_left <> in_right")
        .selectExpr(*MATCH_KEY, "in_left AS is_deleted")
    )


def rule_change_impact(
    parts: DataFrame,
    vehicles: DataFrame,
    rules: DataFrame,
    changes: DataFrame,
    fleet: DataFrame,
    rates: DataFrame,
    year: int,
) -> DataFrame:
    """Compare eligible vehicles and market potential before and after pending rule changes.

    Returns only the market/part pairs that gain or lose vehicles. Only affected parts are matched,
    using their old and new rules in a single pass.
    """
    latest_changes = get_latest_changes(changes, RULE_KEY)
    old_rules = with_exists_flag(
        rules, latest_changes, RULE_KEY, "replaced"
    ).selectExpr(*rules.columns, "true AS before", "NOT replaced AS after")
    new_rules = latest_changes.filter("NOT is_deleted").selectExpr(
        *rules.columns, "false AS before", "true AS after"
    )
    effective_rules = filter_effective_rules(old_rules.union(new_rules), year_end(year))
    affected_parts = rules_for_parts(
        effective_rules.filter("before <> after"), active_parts(parts)
    )
    fitments = (
        match(
            rules_for_parts(effective_rules, affected_parts),
            vehicles,
            ["part_number", "before", "after"],
        )
        .groupBy(*FITMENT_KEY)
        .agg(F.expr("bool_or(before) AS before"), F.expr("bool_or(after) AS after"))
    )
    return (
        attach_rates(
            age_cohorts(eligible_fleet(fitments, fleet, year), ["before", "after"]),
            rates,
        )
        .withColumn("potential", potential_qty())
        .groupBy(*MARKET_PART)
        .agg(
            F.expr("sum(IF(before, vehicles, 0)) AS vehicles_before"),
            F.expr("sum(IF(after, vehicles, 0)) AS vehicles_after"),
            F.expr("sum(IF(before, 0, vehicles)) AS vehicles_gained"),
            F.expr("sum(IF(after, 0, vehicles)) AS vehicles_lost"),
            F.expr("sum(IF(before, potential, 0D)) AS potential_before"),
            F.expr("sum(IF(after, potential, 0D)) AS potential_after"),
        )
        .filter("vehicles_gained > 0 OR vehicles_lost > 0")
    )
