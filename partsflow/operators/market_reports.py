"""Market sizing reports: rankings, rollups, attribution, projections and unmatched actuals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partsflow.functions.dates import valid_on, year_end
from partsflow.operators.joins import null_safe_join
from partsflow.operators.market import (
    AGE,
    MARKET_PART,
    VEHICLE_IN_MARKET,
    age_cohorts,
    approved_claims,
    attach_rates,
    captured_share,
    fleet_ages,
    fleet_in_year,
    potential_qty,
    sales_in_year,
)
from partsflow.operators.matching import FITMENT_KEY
from partsflow.sources.scratch import materialize

# Floating-point sums vary slightly between runs, so round them to keep rankings deterministic.
RANKING_DECIMALS = 6


def top_potential(metrics: DataFrame, k: int = 50) -> DataFrame:
    """Return the top ``k`` rows by market potential, with their ``potential_rank``."""
    sort_columns = [
        F.round("total_market_potential_qty", RANKING_DECIMALS).desc(),
        *MARKET_PART,
    ]
    return (
        metrics.orderBy(*sort_columns)
        .limit(k)
        .withColumn(
            "potential_rank", F.row_number().over(Window.orderBy(*sort_columns))
        )
    )


def uncaptured_top_parts(metrics: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` parts in each market by uncaptured potential.

    Spark applies the rank limit within each task before the shuffle, avoiding a full sort of each market.
    """
    uncaptured_qty = F.round(
        F.expr("total_market_potential_qty - coalesce(commercial_sales_qty, 0D)"),
        RANKING_DECIMALS,
    )
    rank_window = Window.partitionBy("market_code").orderBy(
        F.desc("uncaptured_qty"), "part_number"
    )
    return (
        metrics.withColumn("uncaptured_qty", uncaptured_qty)
        .filter("uncaptured_qty > 0")
        .withColumn("gap_rank", F.row_number().over(rank_window))
        .filter(F.col("gap_rank") <= k)
        .select(
            *MARKET_PART,
            "gap_rank",
            "total_market_potential_qty",
            "commercial_sales_qty",
            "uncaptured_qty",
        )
    )


def rollup_level() -> Column:
    """Return a column that labels each rollup row by its non-null grouping keys."""
    return F.expr(
        "CASE WHEN market_code IS NULL THEN IF(part_number IS NULL, 'total', 'part') "
        "ELSE IF(part_number IS NULL, 'market', 'market_part') END AS rollup_level"
    )


def market_rollup(metrics: DataFrame, eligible: DataFrame) -> DataFrame:
    """Aggregate the metrics per market, per part and overall.

    Quantities are additive, and the share is computed from their sums. Vehicle counts are not, since a vehicle
    may be eligible for many parts, so they are recomputed from ``eligible``, which should be materialized first.
    """
    grouping_sets = [["market_code"], ["part_number"], []]
    quantity_columns = (
        "total_market_potential_qty",
        "warranty_claim_qty",
        "commercial_sales_qty",
    )
    totals = metrics.groupingSets(grouping_sets, *MARKET_PART).agg(
        *[F.sum(name).alias(name) for name in quantity_columns]
    )
    return null_safe_join(
        _count_distinct_vehicles(eligible), totals, MARKET_PART
    ).select(rollup_level(), "*", captured_share())


def _count_distinct_vehicles(eligible: DataFrame) -> DataFrame:
    """Compute exact distinct VIN counts per market, per part and overall.

    Each fitment has one current row, so a (part, VIN) pair repeats only if the VIN is eligible in multiple markets.
    Only those VINs' fitments are shuffled for a distinct count; the rest are aggregated map-side.
    """
    fitments = eligible.filter("is_current").select(*FITMENT_KEY)
    vehicles = materialize(fitments.select(*VEHICLE_IN_MARKET).distinct())
    multi_market_vins = materialize(
        vehicles.groupBy("vin").agg(F.expr("count(*) AS markets")).filter("markets > 1")
    )

    def count_vins(df: DataFrame, *keys: str) -> DataFrame:
        return (
            df.join(multi_market_vins, "vin", "left")
            .groupBy(*keys)
            .agg(
                F.expr(
                    "count(IF(markets IS NULL, vin, NULL)) + count(DISTINCT IF(markets > 1, vin, NULL)) AS vins"
                )
            )
        )

    return (
        vehicles.groupBy("market_code")
        .agg(F.expr("count(vin) AS vins"))
        .unionByName(count_vins(fitments, "part_number"), allowMissingColumns=True)
        .unionByName(count_vins(vehicles), allowMissingColumns=True)
        .selectExpr(*MARKET_PART, "vins AS eligible_vehicle_count")
    )


def rated_fleet_detail(eligible: DataFrame, rates: DataFrame) -> DataFrame:
    """Break down market potential by vehicle, part and age."""
    return attach_rates(eligible, rates).select(
        *FITMENT_KEY,
        AGE,
        "fleet_rows",
        "band_count",
        "annual_rate",
        potential_qty().alias("potential_qty"),
    )


def potential_by_model(
    fitments: DataFrame,
    vehicles: DataFrame,
    fleet: DataFrame,
    rates: DataFrame,
    year: int,
) -> DataFrame:
    """Aggregate each market's potential by model type and BR.

    To avoid double counting, a vehicle with conflicting rows is assigned its lowest (model type, BR), nulls last.
    """
    model_columns = ("model_type", "br_type")
    vehicle_models = (
        vehicles.groupBy(*VEHICLE_IN_MARKET)
        .agg(
            F.expr(
                "min(struct(model_type IS NULL, model_type, br_type IS NULL, br_type)) AS label"
            )
        )
        .select(*VEHICLE_IN_MARKET, "label.model_type", "label.br_type")
    )
    fleet_with_models = fleet_ages(fleet_in_year(fleet, year)).join(
        vehicle_models, list(VEHICLE_IN_MARKET)
    )
    eligible = null_safe_join(fitments, fleet_with_models, VEHICLE_IN_MARKET)
    vehicle_counts = eligible.groupBy("market_code", *model_columns).agg(
        F.count_distinct("vin").alias("eligible_vehicle_count")
    )
    potential = (
        attach_rates(age_cohorts(eligible, model_columns), rates)
        .groupBy("market_code", *model_columns)
        .agg(
            F.count_distinct("part_number").alias("part_count"),
            F.sum(potential_qty()).alias("potential_qty"),
        )
    )
    return null_safe_join(vehicle_counts, potential, ["market_code", *model_columns])


def project_potential(
    fitments: DataFrame,
    fleet: DataFrame,
    rates: DataFrame,
    year: int,
    horizon_years: int = 5,
) -> DataFrame:
    """Project annual potential over ``horizon_years`` by aging the fleet at the end of ``year``, all else equal."""
    year_end_fleet = fleet_ages(fleet.filter(valid_on(year_end(year)))).filter(
        "is_current"
    )
    projected_cohorts = (
        age_cohorts(null_safe_join(fitments, year_end_fleet, VEHICLE_IN_MARKET))
        .withColumn(
            "outlook_year",
            F.explode(F.lit(list(range(year + 1, year + horizon_years + 1)))),
        )
        .withColumn(AGE, F.col(AGE).cast("long") + F.col("outlook_year") - year)
    )
    return (
        attach_rates(projected_cohorts, rates)
        .groupBy(*MARKET_PART, "outlook_year")
        .agg(
            F.expr("sum(vehicles) AS eligible_vehicle_count"),
            F.expr("sum(IF(band_count = 0, vehicles, 0)) AS uncovered_vehicle_count"),
            F.expr("coalesce(sum(vehicles * annual_rate), 0D) AS potential_qty"),
        )
    )


def with_prior_year_share(metrics: DataFrame) -> DataFrame:
    """Add the prior year's market share to multi-year metrics, or null if that year is missing."""
    prior_year_window = (
        Window.partitionBy(*MARKET_PART).orderBy("reporting_year").rangeBetween(-1, -1)
    )
    return metrics.withColumn(
        "prior_year_share_pct",
        F.max("captured_market_share_pct").over(prior_year_window),
    )


def unmatched_actuals(
    eligible: DataFrame,
    parts: DataFrame,
    claims: DataFrame,
    sales: DataFrame,
    year: int,
) -> DataFrame:
    """Total the year's sales and approved claims for each market and part not in ``eligible``, with a ``reason``."""
    sale_rows = sales_in_year(sales, year).selectExpr(
        *MARKET_PART, "true AS is_sale", "sold_qty AS qty"
    )
    claim_rows = approved_claims(claims, year).selectExpr(
        *MARKET_PART, "false", "replacement_qty"
    )
    actuals = (
        sale_rows.union(claim_rows)
        .groupBy(*MARKET_PART)
        .agg(
            F.expr("count_if(is_sale) AS sale_rows"),
            F.expr("coalesce(sum(qty) FILTER (WHERE is_sale), 0D) AS sales_qty"),
            F.expr("count_if(NOT is_sale) AS claim_rows"),
            F.expr("coalesce(sum(qty) FILTER (WHERE NOT is_sale), 0D) AS claim_qty"),
        )
    )
    unmatched = null_safe_join(
        actuals, eligible.select(*MARKET_PART).distinct(), MARKET_PART, "left_anti"
    )
    catalog = parts.groupBy("part_number").agg(
        F.expr("bool_or(is_active IS TRUE) AS is_active")
    )
    return null_safe_join(unmatched, catalog, ["part_number"], "left").selectExpr(
        *MARKET_PART,
        """CASE WHEN market_code IS NULL OR part_number IS NULL THEN 'missing_key'
                WHEN is_active IS NULL THEN 'unknown_part'
                WHEN NOT is_active THEN 'inactive_part'
                ELSE 'no_eligible_vehicle' END AS reason""",
        "sale_rows",
        "sales_qty",
        "claim_rows",
        "claim_qty",
    )
