"""Builds small source tables from Python rows."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from partsflow import Sources
from partsflow.sources.schemas import SCHEMAS

YEAR_END = date(2025, 12, 31)
DEFAULT_START_DATE = date(2020, 1, 1)


def utc(*components: int) -> datetime:
    return datetime(*components, tzinfo=timezone.utc)


def _to_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a source table name or a DDL string."""
    spark_schema = SCHEMAS[schema] if schema in SCHEMAS else StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(spark_schema, rows), spark_schema)


def create_sources(spark: SparkSession, tables: Mapping[str, list[tuple]]) -> Sources:
    return Sources(spark, lambda name: create_df(spark, name, tables[name]))


def write_tables(folder: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Append one Parquet file to each table's directory and return the root path."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a temporary path and rename atomically so a running stream never reads a partial file.
        temp_path = table_dir / "_unfinished"
        file_index = len(list(table_dir.iterdir()))
        pq.write_table(_to_arrow_table(SCHEMAS[name], rows), temp_path)
        temp_path.rename(table_dir / f"{file_index}.parquet")
    return str(folder)


def make_rule(rule_id: str, part_number: str, **overrides) -> tuple:
    """Build an open-ended rule matching all vehicles of model type F, with optional column ``overrides``."""
    values = {
        "rule_version": "1",
        "model_type": "F",
        "valid_from": DEFAULT_START_DATE,
        "is_active": True,
    }
    values |= {"rule_id": rule_id, "part_number": part_number} | overrides
    assert set(values) <= set(SCHEMAS["fitment_rules"].names)
    return tuple(values.get(name) for name in SCHEMAS["fitment_rules"].names)


def spark_hash(*texts: str) -> int:
    """Compute Spark's ``xxhash64`` without Spark."""
    value = 42
    for text in texts:
        value = xxhash.xxh64_intdigest(text.encode(), value)
    return value - 2**64 if value >= 2**63 else value
