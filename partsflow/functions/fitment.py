"""Column expressions for fitment rule conditions: match tiers, markets and option lists.

Option lists have set semantics. A null list is treated as empty, and a null element as a regular value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match tiers, most specific first, based on whether a rule specifies the build variant (BM) and series (BR).
MATCH_TIERS = ("exact", "bm_only", "br_only", "model_only")

NULL_OPTION = "<null>"


def match_tier_index() -> Column:
    """Return the index of a rule's tier in :data:`MATCH_TIERS`."""
    return F.expr("IF(bm_type IS NULL, 2, 0) + IF(br_type IS NULL, 1, 0)")


def match_tier_name(tier_index: Column | str) -> Column:
    return F.get(F.lit(list(MATCH_TIERS)), tier_index)


def market_in_scope(rule_market: str, vehicle_market: str) -> Column:
    """Check whether a rule applies to the vehicle's market. A null rule market matches all markets."""
    return F.expr(f"{rule_market} IS NULL OR {rule_market} = {vehicle_market}")


def options_or_empty(options: Column | str) -> Column:
    return F.coalesce(options, F.expr("CAST(array() AS array<string>)"))


def normalize_options(options: Column | str) -> Column:
    """Deduplicate and sort an option list so that equivalent lists compare equal."""
    return F.sort_array(F.array_distinct(options_or_empty(options)))


def missing_options(required: Column | str, installed: Column | str) -> Column:
    """Return the distinct required options that are not installed."""
    return F.array_except(options_or_empty(required), options_or_empty(installed))


def options_satisfied(required: str, installed: str) -> Column:
    """Check whether every required option is installed."""
    return F.expr(options_satisfied_sql(required, installed))


def options_satisfied_sql(required: str, installed: str) -> str:
    """Build the SQL predicate for :func:`options_satisfied`.

    Most rules require at most one option, so those cases short-circuit before the set difference.
    """
    has_first = f"array_contains({installed}, get({required}, 0))"
    return f"""CASE WHEN {required} IS NULL OR size({required}) = 0 THEN true
                    WHEN {installed} IS NULL OR NOT {has_first} THEN false
                    WHEN size({required}) = 1 AND {has_first} THEN true
                    ELSE size(array_except({required}, {installed})) = 0 END"""


def format_options(options: Column | str) -> Column:
    """Join the options with commas in their stored order. A null list yields null."""
    return F.array_join(options, ",", NULL_OPTION)


def format_option_set(options: Column | str) -> Column:
    """Join the sorted, distinct options with commas. A null list yields an empty string."""
    labels = F.transform(
        F.array_distinct(options_or_empty(options)),
        lambda code: F.coalesce(code, F.lit(NULL_OPTION)),
    )
    return F.array_join(F.sort_array(labels), ",")
