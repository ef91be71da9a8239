"""Read and publish tables in a catalog schema."""

import logging
import re
import uuid
from collections.abc import Iterable, Mapping
from functools import cached_property, partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.session import run_concurrently
from partsflow.sources import filesystem
from partsflow.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

SESSION_CATALOG = "spark_catalog"

# Formats without a transaction log, for which Spark drops the table before overwriting it.
FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv")


def validate_identifier(name: str, kind: str) -> str:
    """Validate and return ``name``. Only ASCII identifiers are allowed because names are interpolated into SQL."""
    if not (name.isascii() and name.isidentifier()):
        raise ValueError(
            f"The {kind} name {name!r} must consist of ASCII letters, digits and underscores, "
            "and must not start with a digit"
        )
    return name


def to_sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + re.sub(r"(['\\])", r"\\\1", text) + "'"


class Warehouse:
    """Manages the tables in ``catalog.schema``. The schema is created on first write.

    ``location`` sets the storage path of a new schema; if omitted, the catalog's default is used.
    ``table_format`` can be any format available in the session.
    """

    def __init__(
        self,
        spark: SparkSession,
        catalog: str,
        schema: str,
        location: str | None = None,
        table_format: str = "parquet",
    ):
        self.spark = spark
        self.catalog = validate_identifier(catalog, "catalog")
        self.schema = validate_identifier(schema, "schema")
        self.table_format = table_format
        self._location = location
        self._namespace = f"`{catalog}`.`{schema}`"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared checkpoint directory, for runs that should not publish elsewhere."""
        return cls(
            spark,
            SESSION_CATALOG,
            f"partsflow_{uuid.uuid4().hex}",
            new_scratch_path(spark),
        )

    def __str__(self) -> str:
        return f"{self.catalog}.{self.schema}"

    def qualified(self, table: str) -> str:
        return f"{self._namespace}.`{validate_identifier(table, 'table')}`"

    @cached_property
    def _root(self) -> str:
        """Create the schema if needed and return its location, which is empty if the catalog does not expose it."""
        location_clause = (
            f" LOCATION {to_sql_literal(self._location)}" if self._location else ""
        )
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self._namespace}{location_clause}"
        )
        return unquote(
            self.spark.catalog.getDatabase(self._namespace).locationUri or ""
        )

    def folder(self, table: str) -> str:
        if not self._root:
            raise ValueError(
                f"{table} is kept in files, so the schema {self} needs a location"
            )
        return f"{self._root.rstrip('/')}/{validate_identifier(table, 'table').lower()}"

    def exists(self, table: str) -> bool:
        """Return whether the table exists, restoring it from its backup if a swap was interrupted."""
        if self._is_found(table):
            return True
        if self._is_found(_backup_table_name(table)):
            self._rename(_backup_table_name(table), table)
            return True
        return False

    def read(self, table: str) -> DataFrame:
        if not self.exists(table):
            raise ValueError(f"The table {self}.{table} does not exist")
        return self.spark.table(self.qualified(table))

    def overwrite(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a managed table with ``df`` and return the stored table.

        Readers see the old data until the write completes, and it is preserved if the write fails. Plain file
        formats need a staging table and a rename for this. Other formats handle it natively.
        """
        writer = df.write.format(self.table_format)
        if not (
            self._root
            and self.catalog == SESSION_CATALOG
            and self.table_format.lower() in FILE_FORMATS
        ):
            writer.mode("overwrite").saveAsTable(self.qualified(table))
        elif self.exists(table):
            staging_table = f"{table}__{uuid.uuid4().hex[:12]}"
            writer.saveAsTable(self.qualified(staging_table))
            self._swap(staging_table, table)
        else:
            self._clear_the_way(table)
            writer.saveAsTable(self.qualified(table))
        return self.spark.table(self.qualified(table))

    def write_once(self, table: str, df: DataFrame) -> DataFrame:
        """Return the stored table, creating it from ``df`` if it does not exist."""
        return self.read(table) if self.exists(table) else self.overwrite(table, df)

    def overwrite_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite multiple tables concurrently. They must not depend on each other."""
        writes = [partial(self.overwrite, table, df) for table, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def row_counts(self, tables: Iterable[str]) -> DataFrame:
        """Read each table from the catalog and return its ``table_name`` and ``row_count``."""
        counts = [
            self.read(table).agg(
                F.lit(table).alias("table_name"), F.count("*").alias("row_count")
            )
            for table in tables
        ]
        return reduce(DataFrame.unionByName, counts)

    def _is_found(self, table: str) -> bool:
        """Return whether the table is in the catalog, re-registering it from fully written files if needed.

        Spark's in-memory catalog does not persist tables across sessions.
        """
        if self.spark.catalog.tableExists(self.qualified(table)):
            return True
        is_complete = bool(self._root) and filesystem.is_write_complete(
            self.spark, self.folder(table)
        )
        if is_complete:
            self.spark.catalog.createTable(
                self.qualified(table), self.folder(table), self.table_format
            )
        return is_complete

    def _swap(self, staging_table: str, table: str) -> None:
        backup_table = _backup_table_name(table)
        if self._is_found(backup_table):
            self._rename(backup_table, _backup_table_name(staging_table))
            self._drop(_backup_table_name(staging_table))
        self._rename(table, backup_table)
        self._rename(staging_table, table)
        self._drop(backup_table)

    def _rename(self, table: str, new_name: str) -> None:
        """Rename a table and move its files. A re-registered table is converted from external to managed."""
        name = self.qualified(table)
        is_external = self.spark.catalog.getTable(name).tableType == "EXTERNAL"
        if is_external and filesystem.is_write_complete(self.spark, self.folder(table)):
            # A managed table cannot be created over existing files, so create it empty and then set its location.
            schema = self.spark.table(name).schema
            name = self.qualified(f"{table}__found")
            self._drop(table)
            self.spark.catalog.createTable(
                name, source=self.table_format, schema=schema
            )
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION {to_sql_literal(self.folder(table))}"
            )
        self._clear_the_way(new_name)
        self.spark.sql(f"ALTER TABLE {name} RENAME TO `{self.schema}`.`{new_name}`")

    def _drop(self, table: str) -> None:
        self.spark.sql(f"DROP TABLE {self.qualified(table)}")

    def _clear_the_way(self, table: str) -> None:
        """Quarantine orphaned files at the table's location, such as those left by an interrupted write."""
        if filesystem.exists(self.spark, self.folder(table)):
            quarantine_path = self.folder(f"{table}__leftover_{uuid.uuid4().hex[:12]}")
            log.warning(
                "The files at %s belong to no table, and are moved to %s",
                self.folder(table),
                quarantine_path,
            )
            filesystem.rename(self.spark, self.folder(table), quarantine_path)


def _backup_table_name(table: str) -> str:
    return f"{table}__previous"
