"""Readers that load the source tables and enforce their declared schemas."""

from collections.abc import Callable
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from partsflow.session import run_concurrently
from partsflow.sources.schemas import SCHEMAS, conform_to_schema, require_columns


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet``, a single file or a directory, without schema enforcement."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _resolve_read_schema(spark: SparkSession, folder: str, table: str) -> StructType:
    """Validate the files against the declared schema and return the schema to read them with.

    Without validation, Parquet would read a missing column as nulls. Columns that need casting keep their stored type.
    """
    raw_df = read_raw(spark, folder, table)
    return StructType(
        [raw_df.schema[column] for column in conform_to_schema(raw_df, table).columns]
    )


def read_source(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a source table and conform it to its declared schema."""
    reader = spark.read.schema(_resolve_read_schema(spark, folder, table))
    return conform_to_schema(reader.parquet(f"{folder}/{table}.parquet"), table)


def stream_source(
    spark: SparkSession, folder: str, table: str, max_bytes_per_batch: int = 2**36
) -> DataFrame:
    """Read a source table as a file stream in its declared schema. The directory may initially be empty."""
    try:
        schema = _resolve_read_schema(spark, folder, table)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        schema = SCHEMAS[table]
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    # A file stream only accepts a single file via a glob pattern, which also works for a directory.
    stream_df = reader.parquet(f"{folder}/{{{table}.parquet}}")
    require_columns(stream_df, table, SCHEMAS[table].names)
    return conform_to_schema(stream_df, table)


def _source_property(table: str) -> property:
    return property(lambda sources: sources.table(table), doc=f"The ``{table}`` table.")


class Sources:
    """A job's input tables. Tables are loaded lazily, so only those the job reads need to exist."""

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "Sources":
        return cls(spark, lambda table: read_source(spark, folder, table))

    @classmethod
    def in_schema(cls, spark: SparkSession, schema: str) -> "Sources":
        """Create sources backed by the catalog tables ``<schema>.<table>``."""
        return cls(
            spark,
            lambda table: conform_to_schema(spark.table(f"{schema}.{table}"), table),
        )

    @classmethod
    def of(cls, spark: SparkSession, **tables: DataFrame) -> "Sources":
        return cls(spark, lambda table: conform_to_schema(tables[table], table))

    def with_tables(self, **tables: DataFrame) -> "Sources":
        """Return a copy of these sources with the given tables added or overridden."""
        return Sources(
            self.spark,
            lambda name: (
                conform_to_schema(tables[name], name)
                if name in tables
                else self.table(name)
            ),
        )

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    def tables(self, *names: str) -> list[DataFrame]:
        """Load multiple tables, running file listing and schema validation concurrently."""
        run_concurrently(
            self.spark,
            *[partial(self.table, name) for name in names if name not in self._opened],
        )
        return [self.table(name) for name in names]

    parts = _source_property("parts_master")
    rules = _source_property("fitment_rules")
    vehicles = _source_property("vehicles")
    fleet = _source_property("fleet")
    rates = _source_property("replacement_rates")
    claims = _source_property("warranty_claims")
    sales = _source_property("commercial_sales")
    history = _source_property("demand_history")
    supersessions = _source_property("part_supersessions")
    rule_changes = _source_property("rule_changes")
    vehicle_changes = _source_property("vehicle_changes")
    extract_lines = _source_property("extract_lines")
    exclusions = _source_property("exclusion_rules")
    trusted_decisions = _source_property("trusted_decisions")
