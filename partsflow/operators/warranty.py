"""Warranty claim analysis: eligibility, repeat repairs and part replacement rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partsflow.operators.applicability import dated_fitments
from partsflow.operators.joins import (
    with_hash_join_hint,
    null_safe_join,
    with_exists_flag,
)
from partsflow.operators.market import (
    AGE,
    APPROVED,
    BAND_KEY,
    MARKET_PART,
    VEHICLE_IN_MARKET,
    approved_claims,
    aggregate_rate_bands,
)
from partsflow.operators.matching import FITMENT_KEY, active_parts
from partsflow.operators.ordering import get_last_per_key, with_window_columns
from partsflow.operators.spans import to_day_spans, merge_spans
from partsflow.sources.schemas import SCHEMAS, require_columns
from partsflow.sources.scratch import materialize

# The most recently loaded row is the current version. The other columns are deterministic tie-breakers.
VERSION_ORDER = (
    "loaded_at",
    "claim_status",
    "replacement_qty",
    "claim_date",
    "vin",
    "market_code",
    "part_number",
)

CLAIM_TOTAL_KEY = (*MARKET_PART, "claim_year")

MAX_PLAUSIBLE_AGE = 40

# Bisection searches for the log-rate slope within +/- _MAX_SLOPE, with enough iterations for double precision.
_MAX_SLOPE = 50.0
_BISECTION_ITERATIONS = 60

_PART_BITMASK = "shiftleft(1L, pmod(hash(part_number), 64))"
_CLAIM_BITMAP_FILTER = f"(claimed_bits & {_PART_BITMASK}) <> 0"


def current_claims(claims: DataFrame) -> DataFrame:
    """Return the latest version of each claim, with its number of distinct versions as ``version_count``."""
    require_columns(claims, "warranty_claims", SCHEMAS["warranty_claims"].names)
    return get_last_per_key(
        claims.distinct(),
        ["claim_id"],
        VERSION_ORDER,
        F.count("*").alias("version_count"),
    )


def filter_countable_claims(claims: DataFrame) -> DataFrame:
    """Return the approved claims with a non-null market, part and ``claim_year``."""
    approved = claims.filter(F.col("claim_status") == APPROVED).withColumn(
        "claim_year", F.year("claim_date")
    )
    return approved.dropna(subset=list(CLAIM_TOTAL_KEY))


def aggregate_yearly_claims(latest_claims: DataFrame) -> DataFrame:
    return (
        filter_countable_claims(latest_claims)
        .groupBy(*CLAIM_TOTAL_KEY)
        .agg(
            F.expr("count(*) AS claim_count"),
            F.expr("coalesce(sum(replacement_qty), 0D) AS warranty_claim_qty"),
        )
    )


def repeat_claims(claims: DataFrame, within_days: int = 90) -> DataFrame:
    """Return approved claims dated at most ``within_days`` after the previous one for the same vehicle and part."""
    repairs = (
        current_claims(claims)
        .filter(F.col("claim_status") == APPROVED)
        .select("claim_id", "vin", "part_number", "claim_date")
        .dropna()
    )
    lag_columns = {"previous_claim_id": "claim_id", "previous_date": "claim_date"}
    return (
        with_window_columns(
            repairs,
            ["vin", "part_number"],
            ["claim_date", "claim_id"],
            previous=lag_columns,
        )
        .withColumn("days_since", F.datediff("claim_date", "previous_date"))
        .filter(F.col("days_since") <= within_days)
        .drop("previous_date")
    )


def claim_eligibility(
    claims: DataFrame,
    parts: DataFrame,
    vehicles: DataFrame,
    rules: DataFrame,
    fleet: DataFrame,
) -> DataFrame:
    """Assign each claim an eligibility ``verdict`` using the fleet and fitment rules as of the claim date."""
    claim_columns = ["claim_id", "vin", "market_code", "part_number", "claim_date"]
    claim_lines = materialize(claims.select(*claim_columns).distinct())
    fitments = _prefilter_claimed_fitments(claim_lines, parts, vehicles, rules)
    claimed_fitments = null_safe_join(
        fitments, claim_lines.select(*FITMENT_KEY).distinct(), FITMENT_KEY, "left_semi"
    )

    claim_lines = with_exists_flag(claim_lines, vehicles, ["vin"], "is_known")
    claim_lines = with_exists_flag(
        claim_lines, active_parts(parts), ["part_number"], "is_active"
    )
    claim_lines = _flag_claims_within_spans(
        claim_lines,
        to_day_spans(fleet, *VEHICLE_IN_MARKET),
        VEHICLE_IN_MARKET,
        "in_fleet",
    )
    claim_lines = _flag_claims_within_spans(
        claim_lines, claimed_fitments, FITMENT_KEY, "fits"
    )
    return claim_lines.selectExpr(
        *claim_columns,
        f"""CASE WHEN {" OR ".join(f"{column} IS NULL" for column in claim_columns)} THEN 'incomplete'
                 WHEN NOT is_known THEN 'unknown_vehicle'
                 WHEN NOT is_active THEN 'no_active_part'
                 WHEN NOT in_fleet THEN 'not_in_fleet'
                 WHEN NOT fits THEN 'not_applicable'
                 ELSE 'eligible' END AS verdict""",
    )


def claimed_bits(claims: DataFrame) -> DataFrame:
    """Build a 64-bit ``claimed_bits`` bitmap per vehicle and market, hashing each claimed part to one bit.

    When passed through the match, it acts as a Bloom filter that drops most unclaimed fitments before any shuffle.
    """
    return claims.groupBy(*VEHICLE_IN_MARKET).agg(
        F.expr(f"bit_or({_PART_BITMASK}) AS claimed_bits")
    )


def _prefilter_claimed_fitments(
    claims: DataFrame, parts: DataFrame, vehicles: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return all dated fitments that have a claim, plus a few false positives from the bitmap filter."""
    vehicles_with_claims = null_safe_join(
        vehicles, claimed_bits(claims), VEHICLE_IN_MARKET
    )
    return (
        dated_fitments(parts, vehicles_with_claims, rules, ["claimed_bits"])
        .filter(_CLAIM_BITMAP_FILTER)
        .drop("claimed_bits")
    )


def _flag_claims_within_spans(
    claims: DataFrame, spans: DataFrame, keys: tuple[str, ...], flag_column: str
) -> DataFrame:
    """Flag claims dated within a span for their key. Merged spans are disjoint, so the join cannot duplicate claims."""
    is_within_span = F.expr(
        "unix_date(claim_date) >= first AND unix_date(claim_date) <= last"
    )
    joined = null_safe_join(
        claims, merge_spans(spans, keys), keys, "left", is_within_span
    )
    return joined.select(*claims.columns, F.isnotnull("first").alias(flag_column))


def _aggregate_claims_by_age(
    eligible: DataFrame, claims: DataFrame, measure: Column, group_keys: tuple[str, ...]
) -> DataFrame:
    """Count ``vehicles`` and sum ``measure`` over their claims as ``claimed``, per group and current age."""
    claim_totals = claims.groupBy(*FITMENT_KEY).agg(measure.alias("claimed"))
    return (
        null_safe_join(
            eligible.filter("is_current"),
            with_hash_join_hint(claim_totals),
            FITMENT_KEY,
            "left",
        )
        .groupBy(*group_keys, AGE)
        .agg(
            F.expr("count(*) AS vehicles"),
            F.expr("coalesce(sum(claimed), 0) AS claimed"),
        )
    )


def observed_replacement_rates(
    eligible: DataFrame, rates: DataFrame, claims: DataFrame, year: int
) -> DataFrame:
    """Compute the claimed quantity per eligible vehicle in each rate band, alongside the band's assumed rate.

    If ``eligible`` includes the :func:`claimed_bits` for these claims, fitments are prefiltered before the claims join.
    """
    prefiltered = (
        eligible.filter(_CLAIM_BITMAP_FILTER)
        if "claimed_bits" in eligible.columns
        else eligible
    )
    claim_totals = _aggregate_claims_by_age(
        prefiltered,
        approved_claims(claims, year),
        F.sum("replacement_qty"),
        MARKET_PART,
    )
    vehicle_counts = (
        eligible.filter("is_current")
        .groupBy(*MARKET_PART, AGE)
        .agg(F.expr("count(*) AS vehicles"))
    )
    cohorts = vehicle_counts.withColumn("claimed", F.lit(0.0)).unionByName(
        claim_totals.withColumn("vehicles", F.lit(0))
    )
    return (
        cohorts.join(
            with_hash_join_hint(aggregate_rate_bands(rates)), list(MARKET_PART)
        )
        .filter(F.col(AGE).between(F.col("age_min_years"), F.col("age_max_years")))
        .groupBy(*BAND_KEY)
        .agg(
            F.expr("sum(vehicles) AS vehicle_count"),
            F.expr("sum(claimed) AS claim_qty"),
            F.expr("sum(claimed) / sum(vehicles) AS observed_rate"),
            F.expr("max(highest_rate) AS assumed_rate"),
        )
    )


def fit_replacement_rate_model(
    eligible: DataFrame, claims: DataFrame, year: int
) -> DataFrame:
    """Fit a Poisson regression of claims per vehicle and part on age for each market: rate = exp(a + b * age).

    The likelihood depends only on the counts per age, so each market is fitted from at most 41
    rows. At the optimum, fitted and observed claims have the same total and mean age. The fitted
    mean age increases with b, so b is found by bisection and a is then derived from the total.
    """
    valid_age_fitments = eligible.filter(F.col(AGE).between(0, MAX_PLAUSIBLE_AGE))
    market_stats = (
        _aggregate_claims_by_age(
            valid_age_fitments,
            approved_claims(claims, year),
            F.count_distinct("claim_id"),
            ("market_code",),
        )
        .groupBy("market_code")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct({AGE}, vehicles, claimed))) AS cohorts"
            ),
            F.expr("sum(claimed) AS all_claims"),
            F.expr(f"try_divide(sum(claimed * {AGE}), sum(claimed)) AS mean_age"),
            F.expr("count_if(claimed > 0) AS ages_claimed"),
        )
        .filter("ages_claimed >= 2")
    )

    def compute_moment(slope: Column, power: int) -> Column:
        """Sum (age - mean age) ** power over all vehicles, weighted by their relative rate."""

        def add_cohort(acc: Column, cohort: Column) -> Column:
            centered_age = cohort[AGE] - F.col("mean_age")
            return acc + cohort["vehicles"] * F.exp(slope * centered_age) * F.pow(
                centered_age, power
            )

        return F.aggregate("cohorts", F.lit(0.0), add_cohort)

    def bisect_slope(slope: Column, iteration: Column) -> Column:
        return slope - F.signum(compute_moment(slope, 1)) * _MAX_SLOPE / F.pow(
            F.lit(2), iteration
        )

    return (
        market_stats.withColumn(
            "slope",
            F.aggregate(
                F.sequence(F.lit(1), F.lit(_BISECTION_ITERATIONS)),
                F.lit(0.0),
                bisect_slope,
            ),
        )
        .withColumn(
            "rate_at_mean_age", F.col("all_claims") / compute_moment(F.col("slope"), 0)
        )
        .select("*", F.inline("cohorts"))
        .selectExpr(
            "market_code",
            AGE,
            "vehicles AS observation_count",
            "claimed AS claim_count",
            f"rate_at_mean_age * exp(slope * ({AGE} - mean_age)) AS fitted_rate",
        )
    )
