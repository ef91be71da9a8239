"""Generate synthetic sources of any size for acceptance testing a deployment before real data is connected.

Vehicle ``i`` and part ``j`` cycle through the same codes, so part ``j`` fits if and only if
``i % 8 == j % 8`` and either the part requires no option (``j % 3 > 0``) or the vehicle has it (``i % 3 == 0``).
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.functions.dates import utc_midnight
from partsflow.sources.schemas import SCHEMAS

# Values that the synthetic rows cycle through.
MARKETS = ("US", "DE", "FR", "UK")
MODEL_TYPES = ("F", "AF")
BM_TYPES = tuple(f"BM-{number:03}" for number in range(1, 9))
BR_TYPES = tuple(f"BR-{number:02}" for number in range(1, 5))
POSITIONS = ("ENGINE", "FRONT", "REAR")
INSTALLED_OPTIONS = (["OPT-A", "OPT-C"], ["OPT-B"], ["OPT-B"])
REQUIRED_OPTIONS = (["OPT-A"], [], [])
RULE_VERSION = "synthetic-v1"
VALID_FROM = date(2020, 1, 1)

# Each band is (minimum age, maximum age, annual replacement rate).
RATE_BANDS = ((0, 9, 0.035), (10, 20, 0.075))
MAX_VEHICLE_AGE = 20

# Sampling ratios: about one in N fitments generates a claim or a sale.
FITMENTS_PER_CLAIM = 37
FITMENTS_PER_SALE = 23


def _build_source_table(rows: DataFrame, table: str, **overrides) -> DataFrame:
    """Project ``rows`` onto the schema of ``table``. Columns not in ``overrides`` are taken from ``rows``."""
    return rows.select(
        *[
            F.lit(overrides.get(field.name, F.col(field.name)))
            .cast(field.dataType)
            .alias(field.name)
            for field in SCHEMAS[table]
        ]
    )


def _cycle(values: Sequence, index: Column) -> Column:
    return F.get(F.lit(list(values)), (index % len(values)).cast("int"))


def _build_code_columns(index: Column) -> dict[str, Column]:
    values_by_column = {
        "model_type": MODEL_TYPES,
        "bm_type": BM_TYPES,
        "br_type": BR_TYPES,
    }
    return {
        column: _cycle(values, index) for column, values in values_by_column.items()
    }


def _generate_ids(spark: SparkSession, count: int, entity_name: str) -> DataFrame:
    if count < 1:
        raise ValueError(f"The number of {entity_name} must be at least 1, not {count}")
    return spark.range(count)


_ALWAYS_VALID = {"valid_from": VALID_FROM, "valid_to": None, "is_active": True}


def generate_vehicles(spark: SparkSession, count: int) -> DataFrame:
    index = F.col("id")
    return _build_source_table(
        _generate_ids(spark, count, "vehicles"),
        "vehicles",
        vin=F.format_string("VIN%010d", index),
        market_code=_cycle(MARKETS, index),
        installed_options=_cycle(INSTALLED_OPTIONS, index),
        **_build_code_columns(index),
    )


def generate_parts(spark: SparkSession, count: int) -> DataFrame:
    ids = _generate_ids(spark, count, "parts")
    return _build_source_table(
        ids,
        "parts_master",
        part_number=F.format_string("PART-%06d", "id"),
        is_active=True,
    )


def generate_rules(parts: DataFrame) -> DataFrame:
    """Generate one rule per part from the part number's numeric suffix. Every fifth rule applies to all markets."""
    index = F.regexp_substr("part_number", F.lit("[0-9]+$")).try_cast("long")
    return _build_source_table(
        parts,
        "fitment_rules",
        rule_id=F.format_string("RULE-%s", "part_number"),
        rule_version=RULE_VERSION,
        market_code=F.when(index % 5 > 0, _cycle(MARKETS, index)),
        fitment_position=_cycle(POSITIONS, index),
        required_options=_cycle(REQUIRED_OPTIONS, index),
        **_build_code_columns(index),
        **_ALWAYS_VALID,
    )


def derive_fleet(vehicles: DataFrame) -> DataFrame:
    """Generate an active fleet row for each vehicle, with an age derived from a hash of its VIN."""
    return _build_source_table(
        vehicles,
        "fleet",
        vehicle_age_years=F.pmod(F.xxhash64("vin"), MAX_VEHICLE_AGE + 1),
        **_ALWAYS_VALID,
    )


def generate_rate_grid(
    parts: DataFrame,
    markets: Sequence[str] = MARKETS,
    bands: Sequence[tuple[int, int, float]] = RATE_BANDS,
) -> DataFrame:
    """Generate the same rate bands for every combination of part and market."""
    band_structs = F.array(*[F.struct(*map(F.lit, band)) for band in bands])
    part_bands = parts.select(
        "part_number",
        F.inline(band_structs).alias("age_min_years", "age_max_years", "rate"),
    )
    grid = part_bands.withColumn("market_code", F.explode(F.lit(list(markets))))
    return _build_source_table(
        grid, "replacement_rates", annual_replacement_rate=F.col("rate"), is_active=True
    )


def _sample_fitments(matches: DataFrame, modulus: int) -> DataFrame:
    sampled = matches.filter(
        f"is_applicable AND xxhash64(vin, part_number) % {modulus} = 0"
    )
    return sampled.select("vin", "part_number", "market_code").distinct()


def sample_claims(matches: DataFrame, year: int) -> DataFrame:
    """Generate approved single-unit claims for a deterministic sample of fitments."""
    claim_date = F.lit(date(year, 6, 15))
    return _build_source_table(
        _sample_fitments(matches, FITMENTS_PER_CLAIM),
        "warranty_claims",
        claim_id=F.format_string("CLM-%s-%s", "vin", "part_number"),
        claim_date=claim_date,
        claim_status="APPROVED",
        replacement_qty=1,
        loaded_at=utc_midnight(claim_date),
    )


def sample_sales(matches: DataFrame, year: int) -> DataFrame:
    """Generate single-unit sales for a deterministic sample of fitments."""
    sale_date = F.lit(date(year, 7, 15))
    return _build_source_table(
        _sample_fitments(matches, FITMENTS_PER_SALE),
        "commercial_sales",
        sale_id=F.format_string("SALE-%s-%s", "vin", "part_number"),
        sale_date=sale_date,
        sold_qty=1,
        loaded_at=utc_midnight(sale_date),
    )


def build_synthetic_sources(
    spark: SparkSession, vehicle_count: int, part_count: int
) -> dict[str, DataFrame]:
    """Build the five sources upstream of matching, keyed by table name. Claims and sales derive from the matches."""
    vehicles = generate_vehicles(spark, vehicle_count)
    parts = generate_parts(spark, part_count)
    return {
        "parts_master": parts,
        "vehicles": vehicles,
        "fitment_rules": generate_rules(parts),
        "fleet": derive_fleet(vehicles),
        "replacement_rates": generate_rate_grid(parts),
    }
