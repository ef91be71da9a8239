"""Estimate annual replacement potential per market and part, and compare it with claims and sales.

Potential is the expected number of replacements for compatible vehicles in operation. Only
commercial sales count towards captured share; warranty claims are reported separately.

Fleet rows are pre-aggregated by vehicle and age before the fitment join, and fitments by market,
part and age before the rate join. This prevents join fan-out from duplicate rows and reduces a
part that fits most vehicles to a few dozen rows before the rate lookup.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partsflow.functions.dates import in_year, valid_between, year_end, year_start
from partsflow.functions.measures import share_pct
from partsflow.operators.joins import (
    repartition_by_columns,
    repartition_by_row_count,
    with_hash_join_hint,
    is_small,
    null_safe_join,
    estimate_partition_count,
)
from partsflow.operators.matching import (
    FITMENT_KEY,
    distinct_fitments,
    distinct_matches,
)
from partsflow.sources.schemas import MARKET_METRICS, SCHEMAS, require_columns

MARKET_PART = ("market_code", "part_number")
VEHICLE_IN_MARKET = ("vin", "market_code")
BAND_KEY = ("part_number", "market_code", "age_min_years", "age_max_years")
AGE = "vehicle_age_years"
APPROVED = "APPROVED"

# Rows take dozens of times their on-disk size when sorted and hashed.
VEHICLE_BYTES_PER_TASK = 8 * 2**20
RATE_BYTES_PER_TASK = 4 * 2**20

_AGES_PER_ROW = 16


def fleet_in_year(fleet: DataFrame, year: int) -> DataFrame:
    """Return the active fleet rows whose validity period overlaps the year."""
    require_columns(fleet, "fleet")
    return fleet.filter(valid_between(year_start(year), year_end(year)))


def fleet_ages(fleet_rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """Aggregate to one row per vehicle, market and age, with the source row count in ``fleet_rows``.

    ``is_current`` flags exactly one age per vehicle and market: the one with the latest ``valid_from``,
    breaking ties by highest age. Counting flagged rows gives the vehicle count without a distinct count.
    """
    latest_first = Window.partitionBy(*VEHICLE_IN_MARKET).orderBy(
        F.desc("valid_from"), F.desc_nulls_last(AGE)
    )
    return (
        repartition_by_columns(
            fleet_rows.dropna(subset=list(VEHICLE_IN_MARKET)), tasks, *VEHICLE_IN_MARKET
        )
        .groupBy(*VEHICLE_IN_MARKET, AGE)
        .agg(F.expr("count(*) AS fleet_rows"), F.expr("max(valid_from) AS valid_from"))
        .select(
            *VEHICLE_IN_MARKET,
            AGE,
            "fleet_rows",
            (F.row_number().over(latest_first) == 1).alias("is_current"),
        )
    )


def eligible_fleet(
    fitments: DataFrame,
    fleet: DataFrame,
    year: int,
    by_vehicle: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Join distinct fitments to the year's :func:`fleet_ages` on vehicle and market.

    ``by_vehicle`` lets the join share its vehicle and market partitioning with upstream or downstream steps.
    ``tasks`` overrides the session's partition count.
    """
    ages = fleet_ages(fleet_in_year(fleet, year), tasks)
    if by_vehicle:
        return fitments.join(with_hash_join_hint(ages), list(VEHICLE_IN_MARKET))
    return null_safe_join(fitments, ages, VEHICLE_IN_MARKET)


def match_fleet(
    active_rules: DataFrame,
    vehicles: DataFrame,
    fleet: DataFrame,
    year: int,
    vehicle_facts: DataFrame | None = None,
) -> DataFrame:
    """Match rules to vehicles, returning the same rows as :func:`eligible_fleet` without precomputed fitments.

    Ages are joined to vehicles before matching. This avoids a separate shuffle of the much larger
    fitment set and skips vehicles that are not in the fleet.
    Columns from ``vehicle_facts``, which must have at most one row per vehicle and market, are also passed through.
    """
    require_columns(vehicles, "vehicles")
    extra_columns = [AGE, "fleet_rows", "is_current"]
    vehicle_specs = vehicles.select(*SCHEMAS["vehicles"].names)
    tasks = estimate_partition_count(
        vehicles, fleet, bytes_per_task=VEHICLE_BYTES_PER_TASK
    )
    if not is_small(vehicles):
        vehicle_specs = repartition_by_columns(vehicle_specs, tasks, *VEHICLE_IN_MARKET)
    enriched = eligible_fleet(vehicle_specs, fleet, year, by_vehicle=True, tasks=tasks)
    if vehicle_facts is not None:
        enriched = enriched.join(
            with_hash_join_hint(vehicle_facts), list(VEHICLE_IN_MARKET), "left"
        )
        extra_columns += vehicle_facts.drop(*VEHICLE_IN_MARKET).columns
    eligible = distinct_matches(
        active_rules,
        enriched,
        ["part_number"],
        ["vin", *extra_columns],
        few_vehicles=is_small(vehicles),
    )
    return eligible.select(*FITMENT_KEY, *extra_columns)


def vehicles_in_fleet(vehicles: DataFrame, fleet: DataFrame, year: int) -> DataFrame:
    """Keep the vehicles that are in their market's fleet during the year, without attaching ages."""
    fleet_keys = (
        fleet_in_year(fleet, year).select(*VEHICLE_IN_MARKET).dropna().distinct()
    )
    return null_safe_join(vehicles, fleet_keys, VEHICLE_IN_MARKET, "left_semi")


def age_cohorts(
    eligible: DataFrame,
    extra_keys: Sequence[str] = (),
    by_part: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Count ``fleet_rows`` and ``vehicles`` per market, part and age. Each vehicle counts at its current age.

    ``by_part`` also repartitions by market and part into ``tasks`` partitions for a downstream join. Since there
    are many small cohorts, adjacent ages are packed into arrays for both shuffles and exploded afterwards.
    """
    keys = [*MARKET_PART, *extra_keys]
    if not by_part:
        return eligible.groupBy(*keys, AGE).agg(
            F.expr("sum(fleet_rows) AS fleet_rows"),
            F.expr("count_if(is_current) AS vehicles"),
        )

    def sum_by_age(column: str) -> Column:
        sums = [
            f"sum(IF(place = {offset}, {column}, 0))" for offset in range(_AGES_PER_ROW)
        ]
        return F.expr(f"array({', '.join(sums)}) AS {column}_by_age")

    # Shuffle fleet rows minus vehicles instead of the vehicle count: it is mostly zero and compresses well.
    extra_rows_expr = "fleet_rows - IF(is_current, 1, 0) AS further_rows"
    packed = (
        eligible.selectExpr(
            "*",
            extra_rows_expr,
            f"coalesce(try_cast(pmod({AGE}, {_AGES_PER_ROW}) AS int), 0) AS place",
        )
        .groupBy(*keys, F.expr(f"{AGE} - place AS first_age"))
        .agg(sum_by_age("fleet_rows"), sum_by_age("further_rows"))
    )
    vehicle_count_expr = "fleet_rows - further_rows_by_age[place] AS vehicles"
    return (
        repartition_by_columns(packed, tasks, *MARKET_PART)
        .selectExpr("*", "posexplode(fleet_rows_by_age) AS (place, fleet_rows)")
        .filter("fleet_rows > 0")
        .selectExpr(
            *keys, f"first_age + place AS {AGE}", "fleet_rows", vehicle_count_expr
        )
    )


def aggregate_rate_bands(rates: DataFrame, tasks: int | None = None) -> DataFrame:
    """Aggregate active rates per band into ``rate_rows``, ``summed_rate`` and ``highest_rate``.

    The result is partitioned by market and part, so grouping or joining on those keys needs no further shuffle.
    """
    require_columns(rates, "replacement_rates")
    return (
        repartition_by_columns(
            rates.filter("is_active AND market_code IS NOT NULL"), tasks, *MARKET_PART
        )
        .groupBy(*BAND_KEY)
        .agg(
            F.expr("count(*) AS rate_rows"),
            F.expr("sum(annual_replacement_rate) AS summed_rate"),
            F.expr("max(annual_replacement_rate) AS highest_rate"),
        )
    )


def attach_rates(
    df: DataFrame,
    rates: DataFrame,
    few_per_part: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Look up the active rates for each row's market, part and age, preserving the row count.

    ``band_count`` is the number of rate rows covering the age, and ``annual_rate`` is the sum of their rates,
    or null if there are none. ``has_rates`` indicates whether the market and part have any active rate row.

    Set ``few_per_part`` when every market and part has few rows, as with :func:`age_cohorts`. This skips the
    extra shuffle of the rates that lets Spark split a hot key. ``tasks`` is the partition count for the rates.
    """
    rate_schedules = (
        aggregate_rate_bands(rates, tasks)
        .groupBy(*MARKET_PART)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(age_min_years, age_max_years, rate_rows, summed_rate))) AS bands"
            )
        )
    )
    matching_bands = f"filter(bands, band -> {AGE} >= band.age_min_years AND {AGE} <= band.age_max_years)"
    if few_per_part:
        joined = df.join(with_hash_join_hint(rate_schedules), list(MARKET_PART), "left")
    else:
        joined = null_safe_join(
            df, with_hash_join_hint(rate_schedules), MARKET_PART, "left"
        )
    return joined.withColumn("holding", F.expr(matching_bands)).selectExpr(
        *df.columns,
        "bands IS NOT NULL AS has_rates",
        "coalesce(aggregate(holding.rate_rows, 0L, (total, rows) -> total + rows), 0L) AS band_count",
        "aggregate(holding.summed_rate, double(NULL), (total, rate) -> coalesce(total + rate, total, rate))"
        " AS annual_rate",
    )


def potential_qty() -> Column:
    """Return the expected replacements per row. Each fleet row counts as a full year; a missing rate gives 0."""
    return F.expr("coalesce(fleet_rows * annual_rate, 0D)")


def market_potential(eligible: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute the distinct eligible vehicle count and expected replacements per market and part."""
    tasks = estimate_partition_count(rates, bytes_per_task=RATE_BYTES_PER_TASK)
    return (
        attach_rates(
            age_cohorts(eligible, by_part=True, tasks=tasks),
            rates,
            few_per_part=True,
            tasks=tasks,
        )
        .groupBy(*MARKET_PART)
        .agg(
            F.sum("vehicles").alias("eligible_vehicle_count"),
            F.sum(potential_qty()).alias("total_market_potential_qty"),
        )
    )


def attach_current_age_rates(eligible: DataFrame, rates: DataFrame) -> DataFrame:
    """Return one row per eligible vehicle and part, with the rate for the vehicle's current age."""
    return attach_rates(
        eligible.filter("is_current").drop("fleet_rows", "is_current"), rates
    )


def strict_market_potential(vehicle_rates: DataFrame) -> DataFrame:
    """Like :func:`market_potential`, but takes :func:`attach_current_age_rates` output and also counts unrated vehicles."""
    return vehicle_rates.groupBy(*MARKET_PART).agg(
        F.expr("count(*) AS eligible_vehicle_count"),
        F.expr("count_if(annual_rate IS NULL) AS unrated_vehicle_count"),
        F.expr("coalesce(sum(annual_rate), 0D) AS total_market_potential_qty"),
    )


def approved_claims(claims: DataFrame, year: int) -> DataFrame:
    require_columns(
        claims,
        "warranty_claims",
        [*MARKET_PART, "claim_date", "claim_status", "replacement_qty"],
    )
    return claims.filter(
        in_year("claim_date", year) & (F.col("claim_status") == APPROVED)
    )


def sales_in_year(sales: DataFrame, year: int) -> DataFrame:
    require_columns(sales, "commercial_sales", [*MARKET_PART, "sale_date", "sold_qty"])
    return sales.filter(in_year("sale_date", year))


def claim_totals(claims: DataFrame, year: int) -> DataFrame:
    return (
        approved_claims(claims, year)
        .groupBy(*MARKET_PART)
        .agg(F.sum("replacement_qty").alias("warranty_claim_qty"))
    )


def sales_totals(sales: DataFrame, year: int) -> DataFrame:
    return (
        sales_in_year(sales, year)
        .groupBy(*MARKET_PART)
        .agg(F.sum("sold_qty").alias("commercial_sales_qty"))
    )


def captured_share() -> Column:
    return share_pct("commercial_sales_qty", "total_market_potential_qty").alias(
        "captured_market_share_pct"
    )


def attach_sales(potential: DataFrame, sales: DataFrame | None, year: int) -> DataFrame:
    """Add the year's sales and captured market share. Both are null where there is no sales data."""
    if sales is None:
        with_sales = potential.withColumn(
            "commercial_sales_qty", F.lit(None).cast("double")
        )
    else:
        with_sales = potential.join(
            sales_totals(sales, year), list(MARKET_PART), "left"
        )
    return with_sales.select("*", captured_share())


def attach_actuals(
    potential: DataFrame, claims: DataFrame, sales: DataFrame | None, year: int
) -> DataFrame:
    """Join claims and sales to potential to produce market metrics. Actuals without a potential row are dropped."""
    with_claims = potential.join(claim_totals(claims, year), list(MARKET_PART), "left")
    return (
        attach_sales(with_claims, sales, year)
        .withColumns(
            {
                "reporting_year": F.lit(year),
                "warranty_claim_qty": F.expr("coalesce(warranty_claim_qty, 0D)"),
            }
        )
        .select(*MARKET_METRICS.names)
    )


def calculate_market_metrics(
    applicability: DataFrame,
    fleet: DataFrame,
    replacement_rates: DataFrame,
    claims: DataFrame,
    sales: DataFrame | None,
    year: int,
) -> DataFrame:
    """Compute potential, claims, sales and share for each market and part with a compatible vehicle in operation.

    Fleet rows and rates are not deduplicated: a vehicle with two fleet rows in the year, or an age in two
    rate bands, is double-counted in potential. Use :func:`strict_market_potential` to avoid this.
    """
    fitments = distinct_fitments(
        repartition_by_row_count(applicability, *VEHICLE_IN_MARKET)
    )
    eligible = eligible_fleet(fitments, fleet, year, by_vehicle=True)
    return attach_actuals(
        market_potential(eligible, replacement_rates), claims, sales, year
    )
