"""Parse raw extract lines into typed rows. Lines that fail schema validation get a ``reject_reason`` instead."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partsflow.sources.schemas import STRING_ARRAY, SCHEMAS, STRING

LINE_COLUMNS = ("line_id", "file_name", "line_text")

# JSON types accepted for each schema type, as reported by schema_of_variant.
JSON_TYPES = {
    STRING: ("STRING", "VOID"),
    STRING_ARRAY: ("ARRAY<STRING>", "ARRAY<VOID>", "VOID"),
}

SALES_SEPARATOR = ";"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
QUANTITY_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def parse_vehicle_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``vehicles`` line as a single JSON object. Missing fields are null and unknown fields are ignored.

    Lines are parsed as variants because ``from_json`` would silently coerce numbers to strings.
    """
    # The parser stops after one value. To detect trailing content, append a sentinel and check that it is parsed next.
    sentinel = F.md5("line_text")
    wrapped_json = F.try_parse_json(
        F.concat(F.lit("["), "line_text", F.lit(',"'), sentinel, F.lit('"]'))
    )
    parsed_lines = lines.filter("source_name = 'vehicles'").withColumn(
        "parsed", wrapped_json
    )

    def get_field(path: str, data_type: str) -> Column:
        return F.try_variant_get("parsed", path, data_type)

    is_single_object = (get_field("$[1]", "string") == sentinel) & F.col(
        "line_text"
    ).rlike(r"\A\s*\{")
    schema = SCHEMAS["vehicles"]
    fields = {
        column.name: get_field(f"$[0].{column.name}", column.dataType.simpleString())
        for column in schema
    }
    type_mismatches = [
        ~F.schema_of_variant(get_field(f"$[0].{column.name}", "variant")).isin(
            *JSON_TYPES[column.dataType]
        )
        for column in schema
    ]
    reason = (
        F.when(~F.coalesce(is_single_object, F.lit(False)), "malformed")
        .when(F.greatest(*type_mismatches), "bad_type")
        .when(F.coalesce(fields["vin"], F.lit("")) == "", "missing_vin")
    )
    return _with_reject_reason(parsed_lines, reason, fields)


def parse_sales_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``commercial_sales`` line as five unquoted fields. Blank lines and headers are skipped."""
    schema = [
        column for column in SCHEMAS["commercial_sales"] if column.name != "loaded_at"
    ]
    raw_fields = {
        column.name: F.nullif(F.trim(F.get("cells", i)), F.lit(""))
        for i, column in enumerate(schema)
    }
    split_lines = (
        lines.filter("source_name = 'commercial_sales' AND trim(line_text) <> ''")
        .withColumn("cells", F.split("line_text", SALES_SEPARATOR))
        .filter(~raw_fields["sale_id"].eqNullSafe("sale_id"))
    )
    fields = {
        column.name: raw_fields[column.name].try_cast(column.dataType)
        for column in schema
    }
    is_valid_date = (
        raw_fields["sale_date"].rlike(DATE_PATTERN) & fields["sale_date"].isNotNull()
    )
    reason = (
        F.when(F.size("cells") != len(schema), "field_count")
        .when(raw_fields["sale_id"].isNull(), "missing_id")
        .when(raw_fields["sale_date"].isNotNull() & ~is_valid_date, "bad_date")
        .when(~raw_fields["sold_qty"].rlike(QUANTITY_PATTERN), "bad_quantity")
    )
    return _with_reject_reason(split_lines, reason, fields)


def _with_reject_reason(
    lines: DataFrame, reason: Column, fields: dict[str, Column]
) -> DataFrame:
    value_columns = [
        F.when(F.isnull("reject_reason"), value).alias(name)
        for name, value in fields.items()
    ]
    return lines.withColumn("reject_reason", reason).select(
        *LINE_COLUMNS, "reject_reason", *value_columns
    )
