"""Propose fitment rules from the fitments that a trusted system confirms but the rule catalog misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.functions.fitment import (
    match_tier_index,
    normalize_options,
    options_satisfied,
)
from partsflow.operators.joins import (
    with_hash_join_hint,
    null_safe_join,
    with_exists_flag,
    tiled_join,
)
from partsflow.operators.market import VEHICLE_IN_MARKET
from partsflow.operators.matching import FITMENT_KEY, active_parts, match
from partsflow.sources.scratch import materialize

PROPOSAL_KEY = ("part_number", "model_type", "bm_type", "br_type")


def propose_rules(
    decisions: DataFrame, parts: DataFrame, vehicles: DataFrame, active_rules: DataFrame
) -> DataFrame:
    """Propose one all-market rule per part and vehicle build with a gap (a confirmed fitment that no rule matches).

    A proposal requires the options common to all confirmed vehicles of its build. It includes counts
    of the confirmed fitments it would match, the gaps it would close, and the rejected fitments it
    would match (false positives). Fitments with conflicting decisions are ignored.
    """
    labeled_fitments = materialize(
        _expand_decisions_by_configuration(decisions, parts, vehicles, active_rules)
    )
    gap_keys = materialize(
        labeled_fitments.filter("is_gap").select(*PROPOSAL_KEY).distinct()
    )
    proposals = materialize(
        _common_options(
            null_safe_join(
                labeled_fitments.filter("confirmed"),
                with_hash_join_hint(gap_keys),
                PROPOSAL_KEY,
                "left_semi",
            )
        )
    )
    fitments_by_tier = _expand_to_proposed_tiers(labeled_fitments, proposals)
    return (
        null_safe_join(
            fitments_by_tier,
            with_hash_join_hint(proposals),
            PROPOSAL_KEY,
            where=options_satisfied("required_options", "options"),
        )
        .withColumn("option_codes", F.array_join("required_options", ","))
        .select(
            *PROPOSAL_KEY, "option_codes", *VEHICLE_IN_MARKET, "confirmed", "is_gap"
        )
        .distinct()
        .groupBy(*PROPOSAL_KEY, "option_codes")
        .agg(
            F.expr("count_if(confirmed) AS confirmed_count"),
            F.expr("count_if(is_gap) AS gap_count"),
            F.expr("count_if(NOT confirmed) AS refused_count"),
        )
    )


def _expand_to_proposed_tiers(
    labeled_fitments: DataFrame, proposals: DataFrame
) -> DataFrame:
    """Explode each fitment by the match tiers proposed for its part and model type, setting wildcard codes to null."""
    tiers = materialize(
        proposals.groupBy(*PROPOSAL_KEY[:2]).agg(
            F.collect_set(match_tier_index()).alias("lanes")
        )
    )
    return (
        null_safe_join(labeled_fitments, with_hash_join_hint(tiers), PROPOSAL_KEY[:2])
        .withColumn("lane", F.explode("lanes"))
        .withColumn("bm_type", F.expr("IF(lane < 2, bm_type, NULL)"))
        .withColumn("br_type", F.expr("IF(lane % 2 = 0, br_type, NULL)"))
        .select(*labeled_fitments.columns)
    )


def _expand_decisions_by_configuration(
    decisions: DataFrame, parts: DataFrame, vehicles: DataFrame, active_rules: DataFrame
) -> DataFrame:
    """Return one row per vehicle configuration for each non-conflicting decision on an active part."""
    consistent_decisions = (
        decisions.groupBy(*FITMENT_KEY)
        .agg(
            F.expr("bool_and(trusted_fits) AS confirmed"),
            F.expr("bool_or(trusted_fits) AS ever_confirmed"),
        )
        .filter("confirmed = ever_confirmed")
    )
    referenced_vehicles = null_safe_join(
        vehicles, decisions.select("vin").distinct(), ["vin"], "left_semi"
    ).dropna(subset="model_type")
    labeled_fitments = null_safe_join(
        consistent_decisions, active_parts(parts), ["part_number"], "left_semi"
    )
    labeled_fitments = with_exists_flag(
        labeled_fitments,
        match(active_rules, referenced_vehicles, ["part_number"]),
        FITMENT_KEY,
        "has_rule",
    )
    labeled_fitments = materialize(
        labeled_fitments.select(
            *FITMENT_KEY, "confirmed", F.expr("confirmed AND NOT has_rule AS is_gap")
        )
    )
    # Wrap the join key in an array so that null markets compare as equal.
    vehicle_key = F.array(*VEHICLE_IN_MARKET).alias("vehicle")
    options = normalize_options(F.array_compact("installed_options")).alias("options")
    configurations = referenced_vehicles.select(
        vehicle_key, *PROPOSAL_KEY[1:], options
    ).distinct()
    return tiled_join(
        labeled_fitments.select(vehicle_key, "*"), configurations, ["vehicle"]
    ).drop("vehicle")


def _common_options(confirmed_fitments: DataFrame) -> DataFrame:
    """Compute ``required_options`` as the intersection of all option sets for each part and build with a gap."""
    option_sets = confirmed_fitments.groupBy(*PROPOSAL_KEY, "options").agg(
        F.expr("bool_or(is_gap) AS is_gap")
    )
    build_stats = option_sets.groupBy(*PROPOSAL_KEY).agg(
        F.expr("count(*) AS sets"), F.expr("bool_or(is_gap) AS has_gap")
    )
    grouped_options = option_sets.select(
        *PROPOSAL_KEY, F.explode("options").alias("option")
    ).groupBy(*PROPOSAL_KEY, "option")
    return (
        null_safe_join(
            build_stats.filter("has_gap"),
            grouped_options.agg(F.expr("count(*) AS sets")),
            [*PROPOSAL_KEY, "sets"],
            "left",
        )
        .groupBy(*PROPOSAL_KEY)
        .agg(F.expr("sort_array(collect_list(option)) AS required_options"))
    )
