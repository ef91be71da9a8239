"""Incremental Parquet tables that append one partition per update, so existing data is never rewritten."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from partsflow.sources import filesystem
from partsflow.sources.warehouse import Warehouse, to_sql_literal

BATCH_ID = "batch_id"
IS_DELETED = "is_deleted"

# The initial load must sort before every batch, regardless of how batch IDs are assigned.
SEED_BATCH = -(2**63) + 1

KEY_RANGE_COUNT = 32


def build_key_range_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate that covers every value of ``column`` in ``df`` with a bounded number of ranges.

    Unlike a join, the predicate is pushed down to the scan, which skips files and pages outside the ranges.
    """
    keys_df = df.select(column).distinct().repartitionByRange(KEY_RANGE_COUNT, column)
    ranges = (
        keys_df.dropna()
        .groupBy(F.spark_partition_id())
        .agg(F.min(column), F.max(column))
        .collect()
    )
    return reduce(
        or_,
        (F.col(column).between(lower, upper) for _, lower, upper in ranges),
        F.isnull(column),
    )


class PartitionedTable:
    """A catalog table whose partitions are written atomically, one at a time.

    A partition is registered only after its write completes. Partial output from an interrupted write
    is therefore never read, and is overwritten on retry. Concurrent writers are not supported.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        column: str = BATCH_ID,
        column_type: str = "bigint",
    ):
        self.spark = warehouse.spark
        self.name = warehouse.qualified(name)
        self.column = column
        self._folder = warehouse.folder(name)
        self._columns = [field.name for field in schema if field.name != column]
        columns_ddl = ", ".join(
            f"`{field}` {schema[field].dataType.simpleString()}"
            for field in self._columns
        )
        filesystem.make_folder(self.spark, self._folder)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}, {column} {column_type}) "
            f"USING parquet PARTITIONED BY ({column}) LOCATION {to_sql_literal(self._folder)}"
        )
        parse_value = unquote if column_type == "string" else int
        folders = filesystem.list_completed_subfolders(self.spark, self._folder)
        self._finished: set = set()
        self._register(
            [parse_value(folder.removeprefix(f"{column}=")) for folder in folders]
        )

    def finished(self) -> list:
        """Return the values of all committed partitions in ascending order."""
        return sorted(self._finished)

    def has(self, value: int | str) -> bool:
        return value in self._finished

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def partition(self, value: int | str) -> DataFrame:
        return self.read().filter(F.col(self.column) == value).drop(self.column)

    def replace(self, value: int | str, df: DataFrame) -> None:
        """Overwrite a single partition, leaving the others untouched."""
        if self.has(value):
            self._finished.remove(value)
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {self._spec(value)}"
            )
            self.spark.catalog.refreshTable(self.name)
        df.select(*self._columns).write.mode("overwrite").parquet(self._path(value))
        self._register([value])

    def add(self, value: int | str, df: DataFrame) -> None:
        """Write a partition only if it does not exist, so replays are idempotent."""
        if not self.has(value):
            self.replace(value, df)

    def _path(self, value: int | str) -> str:
        return f"{self._folder}/{self.column}={quote(str(value), safe='')}"

    def _spec(self, value: int | str) -> str:
        return f"PARTITION ({self.column} = {to_sql_literal(str(value))})"

    def _register(self, values: Sequence) -> None:
        if values:
            specs = " ".join(
                f"{self._spec(value)} LOCATION {to_sql_literal(self._path(value))}"
                for value in values
            )
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {specs}")
            self._finished.update(values)


class KeyedTable:
    """A merge-on-read table that applies upserts and deletes by key, in numbered batches.

    ``<name>_snapshots`` holds full snapshots and ``<name>_changes`` one partition per batch. For each
    key, the view ``<name>`` returns the rows from the latest batch containing it, falling back to the
    latest snapshot. Write cost therefore scales with batch size rather than table size. A key may
    have multiple rows, and key comparison is null-safe.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        key: Sequence[str],
        batches_per_snapshot: int = 100,
    ):
        self.spark = warehouse.spark
        self.name = warehouse.qualified(name)
        self.key = list(key)
        self.progress_folder = warehouse.folder(f"{name}_progress")
        self.columns = [column for column in schema.names if column != IS_DELETED]
        self._batches_per_snapshot = batches_per_snapshot
        storage_schema = StructType([schema[column] for column in self.columns]).add(
            IS_DELETED, BooleanType()
        )
        self._snapshots = PartitionedTable(
            warehouse, f"{name}_snapshots", storage_schema
        )
        self._changes = PartitionedTable(warehouse, f"{name}_changes", storage_schema)
        self._define_view()

    def last_batch(self) -> int | None:
        """Return the highest committed batch ID, or None for a new table."""
        return max(self._snapshots.finished() + self._changes.finished(), default=None)

    def awaits(self, batch_id: int) -> bool:
        """Return whether the batch still needs to be applied. Raise ValueError if it is out of order."""
        last_batch_id = self.last_batch()
        if last_batch_id is None or batch_id > last_batch_id:
            return True
        if not self._changes.has(batch_id):
            raise ValueError(
                f"{self.name} is at batch {last_batch_id}, so batch {batch_id} comes out of order"
            )
        return False

    def next_batch(self) -> int:
        """Return the next sequential batch ID, for batches without a natural one."""
        return max(self.last_batch() or 0, 0) + 1

    def seed(self, df: DataFrame) -> None:
        """Write the initial snapshot. No-op if the table already has a snapshot or batch."""
        if self.last_batch() is None:
            self._snapshots.add(SEED_BATCH, df.withColumn(IS_DELETED, F.lit(False)))
            self._define_view()

    def apply(self, batch_id: int, df: DataFrame) -> None:
        """Upsert ``df``, replacing all rows for each of its keys. No-op if the batch was already applied.

        A row flagged ``is_deleted`` is a tombstone: its key is deleted unless the batch has other rows for it.
        """
        if not self.awaits(batch_id):
            return
        if IS_DELETED not in df.columns:
            df = df.withColumn(IS_DELETED, F.lit(False))
        self._changes.add(batch_id, df)
        if len(self._open_batches()) >= self._batches_per_snapshot:
            self.compact()
        elif self._open_batches() == [batch_id]:
            self._define_view("ALTER")

    def replace_keys(self, batch_id: int, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete the keys in ``keys_df`` and upsert ``df`` in a single batch."""
        tombstones_df = keys_df.select(*self.key, F.lit(True).alias(IS_DELETED))
        self.apply(
            batch_id,
            df.withColumn(IS_DELETED, F.lit(False)).unionByName(
                tombstones_df, allowMissingColumns=True
            ),
        )

    def compact(self) -> None:
        """Merge uncompacted batches into a new snapshot to keep reads fast."""
        if self._open_batches():
            self._snapshots.add(self.last_batch(), self.entries())
            self._define_view()

    def current(self) -> DataFrame:
        return self.spark.table(self.name)

    def entries(self) -> DataFrame:
        """Return the current rows, including tombstones."""
        return self.spark.sql(self._entries_sql())

    def batch(self, batch_id: int) -> DataFrame:
        """Return the rows written by a batch, including their ``is_deleted`` flags."""
        return self._changes.partition(batch_id)

    def seeded(self) -> DataFrame:
        """Return the initial snapshot written by :meth:`seed`."""
        return self._snapshots.partition(SEED_BATCH).drop(IS_DELETED)

    def _open_batches(self) -> list[int]:
        snapshot_ids = self._snapshots.finished()
        return [
            batch_id
            for batch_id in self._changes.finished()
            if not snapshot_ids or batch_id > snapshot_ids[-1]
        ]

    def _entries_sql(self) -> str:
        snapshot_ids = self._snapshots.finished()
        snapshot_filter = (
            f"{BATCH_ID} = {snapshot_ids[-1]}" if snapshot_ids else "false"
        )
        uncompacted_filter = (
            f"{BATCH_ID} > {snapshot_ids[-1]}" if snapshot_ids else "true"
        )
        # Skip aggregating the oldest uncompacted batch: it supersedes no other and is often a stream's whole backlog.
        uncompacted_ids = self._open_batches()
        later_filter = (
            f"{BATCH_ID} > {uncompacted_ids[0]}" if uncompacted_ids else "true"
        )
        key = ", ".join(self.key)
        columns = ", ".join([*self.columns, IS_DELETED])
        join_condition = " AND ".join(
            f"kept.{column} <=> newest.{column}" for column in self.key
        )
        return f"""
            WITH snapshot AS (SELECT * FROM {self._snapshots.name} WHERE {snapshot_filter}),
                 changes AS (SELECT * FROM {self._changes.name} WHERE {uncompacted_filter}),
                 changed AS (SELECT DISTINCT {key} FROM changes),
                 later AS (SELECT {key}, max({BATCH_ID}) AS newest_batch FROM changes WHERE {later_filter} GROUP BY {key})
            SELECT {columns} FROM snapshot kept LEFT ANTI JOIN changed newest ON {join_condition}
            UNION ALL
            SELECT {columns} FROM changes kept LEFT ANTI JOIN later newest ON {join_condition} AND {BATCH_ID} < newest_batch
        """

    def _define_view(self, command: str = "CREATE OR REPLACE") -> None:
        self.spark.sql(
            f"{command} VIEW {self.name} AS "
            f"SELECT {', '.join(self.columns)} FROM ({self._entries_sql()}) WHERE NOT {IS_DELETED}"
        )
