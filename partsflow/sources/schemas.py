"""Source table schemas and schema validation helpers."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
DAY = DateType()
TIMESTAMP = TimestampType()
LONG = LongType()
DOUBLE = DoubleType()
STRING_ARRAY = ArrayType(STRING)


def _fields(**columns: DataType) -> list[StructField]:
    return [StructField(name, dtype) for name, dtype in columns.items()]


_RULE_FIELDS = _fields(
    rule_id=STRING,
    rule_version=STRING,
    part_number=STRING,
    model_type=STRING,
    bm_type=STRING,
    br_type=STRING,
    market_code=STRING,
    fitment_position=STRING,
    required_options=STRING_ARRAY,
    valid_from=DAY,
    valid_to=DAY,
    is_active=BOOLEAN,
)
_VEHICLE_FIELDS = _fields(
    vin=STRING,
    market_code=STRING,
    model_type=STRING,
    bm_type=STRING,
    br_type=STRING,
    installed_options=STRING_ARRAY,
)
_CHANGE_LOG_FIELDS = _fields(change_id=LONG, changed_at=TIMESTAMP, change_type=STRING)

_TABLE_FIELDS = {
    "parts_master": _fields(part_number=STRING, is_active=BOOLEAN),
    "fitment_rules": _RULE_FIELDS,
    "vehicles": _VEHICLE_FIELDS,
    "fleet": _fields(
        vin=STRING,
        market_code=STRING,
        vehicle_age_years=IntegerType(),
        valid_from=DAY,
        valid_to=DAY,
        is_active=BOOLEAN,
    ),
    "replacement_rates": _fields(
        part_number=STRING,
        market_code=STRING,
        age_min_years=LONG,
        age_max_years=LONG,
        annual_replacement_rate=DOUBLE,
        is_active=BOOLEAN,
    ),
    "warranty_claims": _fields(
        claim_id=STRING,
        vin=STRING,
        market_code=STRING,
        part_number=STRING,
        claim_date=DAY,
        claim_status=STRING,
        replacement_qty=DOUBLE,
        loaded_at=TIMESTAMP,
    ),
    "commercial_sales": _fields(
        sale_id=STRING,
        market_code=STRING,
        part_number=STRING,
        sale_date=DAY,
        sold_qty=DOUBLE,
        loaded_at=TIMESTAMP,
    ),
    "demand_history": _fields(series_id=STRING, ds=TIMESTAMP, y_demand=DOUBLE),
    "part_supersessions": _fields(
        old_part_number=STRING, new_part_number=STRING, effective_date=DAY
    ),
    "rule_changes": _CHANGE_LOG_FIELDS + _RULE_FIELDS,
    "vehicle_changes": _CHANGE_LOG_FIELDS + _VEHICLE_FIELDS,
    "extract_lines": _fields(
        line_id=LONG, source_name=STRING, file_name=STRING, line_text=STRING
    ),
    "exclusion_rules": _RULE_FIELDS,
    "trusted_decisions": _fields(
        vin=STRING, part_number=STRING, market_code=STRING, trusted_fits=BOOLEAN
    ),
}

SCHEMAS = {table: StructType(fields) for table, fields in _TABLE_FIELDS.items()}

MARKET_METRICS = StructType(
    _fields(
        market_code=STRING,
        part_number=STRING,
        reporting_year=IntegerType(),
        eligible_vehicle_count=LONG,
        total_market_potential_qty=DOUBLE,
        warranty_claim_qty=DOUBLE,
        commercial_sales_qty=DOUBLE,
        captured_market_share_pct=DOUBLE,
    )
)

CURRENT_CLAIMS = StructType(
    _TABLE_FIELDS["warranty_claims"] + _fields(version_count=LONG)
)

RULE_HISTORY = StructType(
    _fields(change_id=LONG)
    + _RULE_FIELDS
    + _fields(
        revision=IntegerType(),
        recorded_from=TIMESTAMP,
        recorded_to=TIMESTAMP,
        is_current=BOOLEAN,
    )
)

# Only incremental jobs need the load timestamp, and they require it explicitly.
OPTIONAL_COLUMNS = {"loaded_at"}

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")

# SQL templates for casts that preserve meaning, keyed by (source type, declared type). Timestamps are UTC.
CONVERSIONS = {
    **{(source_type, "int"): "int({})" for source_type in _INTEGER_TYPES},
    **{(source_type, "bigint"): "bigint({})" for source_type in _INTEGER_TYPES},
    **{
        (source_type, "double"): "double({})"
        for source_type in (*_INTEGER_TYPES, "float", "decimal")
    },
    ("date", "timestamp"): "timestamp_seconds(unix_date({}) * 86400L)",
    (
        "timestamp_ntz",
        "timestamp",
    ): "timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01', {}))",
}


class SchemaError(ValueError):
    """Raised when a required column is missing or a column has the wrong type."""


def create_single_row_df(spark: SparkSession, ddl: str, values: Sequence) -> DataFrame:
    """Create a single-row DataFrame from literals, avoiding Python workers on the executors."""
    fields = zip(StructType.fromDDL(ddl), values, strict=True)
    columns = [
        F.lit(value).cast(field.dataType).alias(field.name) for field, value in fields
    ]
    return spark.range(1, numPartitions=1).select(*columns)


def require_columns(
    df: DataFrame, table: str, columns: Iterable[str] | None = None
) -> None:
    """Raise SchemaError if ``df`` is missing any of ``columns`` (default: the required columns of ``table``)."""
    if columns is None:
        columns = [
            name for name in SCHEMAS[table].names if name not in OPTIONAL_COLUMNS
        ]
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise SchemaError(f"{table} lacks the required column(s) {', '.join(missing)}")


def validate_schema(df: DataFrame, table: str) -> StructType:
    """Validate required columns and data types, and return the declared fields present in ``df``."""
    require_columns(df, table)
    actual_types = dict(df.dtypes)
    fields = [field for field in SCHEMAS[table] if field.name in actual_types]
    for field in fields:
        expected_type = field.dataType.simpleString()
        if actual_types[field.name] != expected_type:
            raise SchemaError(
                f"{table}.{field.name} must be {expected_type}, but is {actual_types[field.name]}"
            )
    return StructType(fields)


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast and project ``df`` to the schema of ``table``. Raise SchemaError on missing or incompatible columns."""
    actual_types = {name: dtype.partition("(")[0] for name, dtype in df.dtypes}
    for field in SCHEMAS[table]:
        actual_type = actual_types.get(field.name)
        expected_type = field.dataType.simpleString()
        if actual_type != expected_type and (actual_type, expected_type) in CONVERSIONS:
            df = df.withColumn(
                field.name,
                F.expr(CONVERSIONS[actual_type, expected_type].format(field.name)),
            )
    schema = validate_schema(df, table)
    return df if df.columns == schema.names else df.select(*schema.names)
