"""Data quality checks for source issues that would otherwise silently distort the market metrics."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.operators.joins import null_safe_join
from partsflow.operators.market import AGE, BAND_KEY, VEHICLE_IN_MARKET, attach_rates
from partsflow.operators.matching import FITMENT_KEY, RULE_KEY
from partsflow.operators.spans import (
    to_day_spans,
    find_overlapping_spans,
    span_bound_to_date,
)
from partsflow.sources.schemas import SCHEMAS, validate_schema

# The columns that should uniquely identify a row in each source table.
GRAINS = {
    "parts_master": ("part_number",),
    "fitment_rules": RULE_KEY,
    "vehicles": tuple(SCHEMAS["vehicles"].names),
    "fleet": (*VEHICLE_IN_MARKET, "valid_from", "valid_to"),
    "replacement_rates": BAND_KEY,
    "warranty_claims": ("claim_id",),
    "commercial_sales": ("sale_id",),
    "demand_history": ("series_id", "ds"),
}

# Retired rates are kept as inactive rows, so uniqueness applies only to active rows.
GRAIN_FILTERS = {"replacement_rates": "is_active IS TRUE"}

# Row-level checks. Each predicate is true for an invalid row.
ROW_CHECKS = {
    "fitment_rules": {
        "missing_model_type": "model_type IS NULL",
        "inverted_interval": "valid_to < valid_from",
    },
    "fleet": {"inverted_interval": "valid_to < valid_from"},
    "replacement_rates": {"inverted_interval": "age_max_years < age_min_years"},
}

# Maps each key column to its parent table and the child tables that reference it.
FOREIGN_KEYS = {
    "part_number": (
        "parts_master",
        ("fitment_rules", "replacement_rates", "warranty_claims", "commercial_sales"),
    ),
    "vin": ("vehicles", ("fleet", "warranty_claims")),
}


def check_data_contract(df: DataFrame, table: str) -> DataFrame:
    """Run a table's checks in a single scan and return one row per check. Raises on a missing or mistyped column."""
    validate_schema(df, table)
    checks = ROW_CHECKS.get(table, {})
    counts_per_key = df.groupBy(*GRAINS[table]).agg(
        F.expr("count(*) AS total_rows"),
        F.expr(
            f"greatest(count_if({GRAIN_FILTERS.get(table, 'true')}) - 1, 0) AS repeated_key"
        ),
        *[
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in checks.items()
        ],
    )
    total_exprs = [
        f"coalesce(sum({name}), 0L) AS {name}"
        for name in ("total_rows", "repeated_key", *checks)
    ]
    return (
        counts_per_key.selectExpr(*total_exprs)
        .unpivot("total_rows", None, "check_name", "violating_rows")
        .select(
            F.lit(table).alias("table_name"),
            "check_name",
            "total_rows",
            "violating_rows",
        )
    )


def find_orphan_references(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Find referenced part numbers and VINs missing from their parent table. ``read_table`` loads a table by name."""

    def find_orphans(
        column: str, parent_table: str, child_tables: tuple[str, ...]
    ) -> DataFrame:
        references = [
            read_table(table).select(F.lit(table).alias("table_name"), column)
            for table in child_tables
        ]
        reference_counts = (
            reduce(DataFrame.union, references)
            .dropna()
            .groupBy("table_name", column)
            .count()
        )
        return null_safe_join(
            reference_counts,
            read_table(parent_table).select(column).distinct(),
            [column],
            "left_anti",
        ).selectExpr(
            "table_name",
            f"'{column}' AS column_name",
            f"{column} AS orphan_value",
            "count AS row_count",
        )

    return reduce(
        DataFrame.union,
        [find_orphans(column, *tables) for column, tables in FOREIGN_KEYS.items()],
    )


def find_overlapping_rate_bands(rates: DataFrame) -> DataFrame:
    """Find active age bands that overlap another for the same part and market, which causes double counting."""
    part_market_key = ["part_number", "market_code"]
    bands = rates.filter(
        "is_active AND market_code IS NOT NULL AND age_min_years <= age_max_years"
    ).selectExpr(*part_market_key, "age_min_years AS first", "age_max_years AS last")
    overlapping = find_overlapping_spans(
        bands, part_market_key, {"overlap_count": part_market_key}
    )
    return overlapping.toDF(*BAND_KEY, "row_count", "overlap_count")


def split_rates(
    rates: DataFrame, overlapping_bands: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rates into clean and overlapping rows. Every input row appears in exactly one output."""
    bands = overlapping_bands.select(*BAND_KEY)
    clean = null_safe_join(rates, bands, BAND_KEY, "left_anti", F.col("is_active"))
    overlapping = null_safe_join(
        rates, bands, BAND_KEY, "left_semi", F.col("is_active")
    )
    return clean, overlapping


def find_uncovered_ages(eligible: DataFrame, rates: DataFrame) -> DataFrame:
    """Find eligible rows whose age is not covered by any active band, with a ``reason``."""
    return _with_missing_rate_reason(
        attach_rates(eligible, rates).filter("band_count = 0")
    )


def find_unrated_vehicles(rated: DataFrame) -> DataFrame:
    """Find the vehicles and parts for which the rate lookup returned no rate, with a ``reason``."""
    return _with_missing_rate_reason(rated.filter("annual_rate IS NULL"))


def _with_missing_rate_reason(unrated: DataFrame) -> DataFrame:
    return unrated.selectExpr(
        *FITMENT_KEY,
        AGE,
        f"""CASE WHEN {AGE} IS NULL THEN 'null_age'
                 WHEN NOT has_rates THEN 'no_rates'
                 WHEN band_count = 0 THEN 'outside_bands'
                 ELSE 'null_rate' END AS reason""",
    )


def fleet_interval_conflicts(fleet: DataFrame) -> DataFrame:
    """Find fleet validity intervals that overlap another row for the same vehicle, within or across markets."""
    overlap_keys = {"all_rows": ["vin"], "same_market_rows": VEHICLE_IN_MARKET}
    return find_overlapping_spans(
        to_day_spans(fleet, *VEHICLE_IN_MARKET), VEHICLE_IN_MARKET, overlap_keys
    ).select(
        *VEHICLE_IN_MARKET,
        span_bound_to_date("first").alias("valid_from"),
        span_bound_to_date("last").alias("valid_to"),
        "same_market_rows",
        F.expr("all_rows - same_market_rows AS other_market_rows"),
    )


def bm_br_hierarchy(vehicles: DataFrame) -> DataFrame:
    """Return the BR codes observed for each BM. ``is_main`` flags the one with the most vehicles."""
    pair_counts = (
        vehicles.dropna(subset=["bm_type", "br_type"])
        .groupBy("bm_type", "br_type")
        .agg(F.count_distinct("vin").alias("vehicle_count"))
    )
    bm_summary = pair_counts.groupBy("bm_type").agg(
        F.expr("count(*) AS br_count"),
        F.expr("min(struct(-vehicle_count, br_type)).br_type AS main_br"),
    )
    return null_safe_join(pair_counts, bm_summary, ["bm_type"]).selectExpr(
        *pair_counts.columns, "br_count", "br_type = main_br AS is_main"
    )
