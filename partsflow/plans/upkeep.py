"""Incremental batch updates for the stored rules, vehicles, claims and matches.

Each table tracks the input it has processed, so a rerun resumes from that checkpoint.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from partsflow.functions.dates import utc_date
from partsflow.operators import changes
from partsflow.operators.changes import VEHICLE_KEY
from partsflow.operators.joins import null_safe_join
from partsflow.operators.matching import MATCH_KEY, RULE_KEY, resolve_applicability
from partsflow.operators.warranty import current_claims
from partsflow.plans.market_job import get_published_as_of_date
from partsflow.sources.incremental import (
    BATCH_ID,
    KeyedTable,
    PartitionedTable,
    build_key_range_filter,
)
from partsflow.sources.inputs import Sources
from partsflow.sources.schemas import (
    CURRENT_CLAIMS,
    RULE_HISTORY,
    SCHEMAS,
    create_single_row_df,
    require_columns,
)
from partsflow.sources.scratch import materialize
from partsflow.sources.warehouse import Warehouse

RULES_TABLE = "current_fitment_rules"
VEHICLES_TABLE = "current_vehicles"
CLAIMS_TABLE = "current_claims"
APPLICABILITY_TABLE = "current_parts_applicability"
RULE_HISTORY_TABLE = "fitment_rule_history"

# Number of batches a backlog is split into. An interruption loses at most one batch of work.
DEFAULT_BATCH_COUNT = 3

# Number of consecutive change log entries tracked as one load.
ENTRIES_PER_LOAD = 128

_LOAD_DIGEST_SCHEMA = "load long, digest decimal(38, 0)"
_LOG_OFFSETS_SCHEMA = "rule_change_id long, vehicle_change_id long"


def split_by_arrival(
    df: DataFrame, sequence_col: Column, batches: int
) -> dict[int, DataFrame]:
    """Split ``df`` into equal-width, ascending ranges of ``sequence_col``, keyed by inclusive upper bound."""
    if batches < 1:
        raise ValueError(f"The number of batches must be at least 1, not {batches}")
    min_seq, max_seq = df.agg(F.min(sequence_col), F.max(sequence_col)).first()
    if min_seq is None:
        return {}
    upper_bounds = sorted(
        {min_seq + (max_seq - min_seq) * i // batches for i in range(1, batches + 1)}
    )
    lower_bounds = [min_seq] + [end + 1 for end in upper_bounds[:-1]]
    return {
        end: df.filter(sequence_col.between(start, end))
        for start, end in zip(lower_bounds, upper_bounds)
    }


def merge_batch(table: KeyedTable, batch_id: int, log_entries: DataFrame) -> None:
    """Merge a batch of change log entries, ignoring any older than the stored version of their key."""
    latest_changes = changes.get_latest_changes(log_entries, table.key)
    table.apply(
        batch_id,
        changes.filter_newer_changes(latest_changes, table.entries(), table.key),
    )


def merge_change_log(
    warehouse: Warehouse,
    name: str,
    snapshot: DataFrame,
    log: DataFrame,
    key: Sequence[str],
    batches: int = DEFAULT_BATCH_COUNT,
) -> KeyedTable:
    """Merge all pending change log entries into a table, initializing it from ``snapshot`` if it is new.

    Change IDs increase in arrival order. Each batch ID is the upper bound of its change ID range
    and serves as the high-water mark for resuming.
    """
    snapshot = changes.with_default_version_columns(snapshot)
    table = KeyedTable(warehouse, name, snapshot.schema, key)
    table.seed(snapshot)
    pending_changes = log.filter(F.col("change_id") > table.last_batch())
    for batch_id, entries in split_by_arrival(
        pending_changes, F.col("change_id"), batches
    ).items():
        merge_batch(table, batch_id, entries)
    return table


def merge_rule_changes(
    sources: Sources, warehouse: Warehouse, batches: int = DEFAULT_BATCH_COUNT
) -> DataFrame:
    return merge_change_log(
        warehouse, RULES_TABLE, sources.rules, sources.rule_changes, RULE_KEY, batches
    ).current()


def merge_vehicle_changes(
    sources: Sources, warehouse: Warehouse, batches: int = DEFAULT_BATCH_COUNT
) -> DataFrame:
    log = sources.vehicle_changes
    return merge_change_log(
        warehouse, VEHICLES_TABLE, sources.vehicles, log, VEHICLE_KEY, batches
    ).current()


def _compute_load_digests(df: DataFrame, load_id: Column) -> DataFrame:
    """Compute a checksum per load to detect changes to its rows."""
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast(
        "decimal(38, 0)"
    )
    return df.groupBy(load_id.cast("long").alias("load")).agg(
        F.sum(row_hash).alias("digest")
    )


class DerivedTable:
    """A keyed table in which each key's rows are derived from that key's full input history.

    Input rows are stored in ``<name>_arrivals``, and each batch recomputes its keys from that history,
    so late, duplicate and out-of-order input needs no special handling. Input is sorted by key on write,
    so a batch reads only the relevant key range. ``<name>_loads`` tracks the processed loads.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        source: str,
        schema: StructType,
        key: Sequence[str],
        derive: Callable[[DataFrame], DataFrame],
    ):
        self.table = KeyedTable(warehouse, name, schema, key)
        self._arrivals = PartitionedTable(
            warehouse, f"{name}_arrivals", SCHEMAS[source]
        )
        self._loads = PartitionedTable(
            warehouse, f"{name}_loads", StructType.fromDDL(_LOAD_DIGEST_SCHEMA)
        )
        self._derive = derive

    def absorb(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Ingest one batch, unless it has already been committed.

        Returns the input history of the batch's keys up to and including this batch, each row with its ``batch_id``.
        """
        is_pending = self.table.awaits(batch_id)
        if is_pending:
            self._arrivals.replace(batch_id, df.orderBy(*self.table.key))
        keys = self._arrivals.partition(batch_id).select(*self.table.key).distinct()
        input_history = materialize(
            self.arrivals_of(keys).filter(F.col(BATCH_ID) <= batch_id)
        )
        if is_pending:
            self.table.replace_keys(
                batch_id, keys, self._derive(input_history.drop(BATCH_ID))
            )
        return input_history

    def absorb_all(
        self, df: DataFrame, load_id: Column, batches: int = DEFAULT_BATCH_COUNT
    ) -> DataFrame:
        """Ingest all new or changed loads and return the current table. ``load_id`` increases in arrival order.

        Loads already ingested with the same rows are skipped. The check scans ``df`` once without shuffling
        its rows, and picks up old loads no matter how late they arrive.
        """
        pending = materialize(
            null_safe_join(
                _compute_load_digests(df, load_id),
                self._loads.read(),
                ["load", "digest"],
                "left_anti",
            )
        )
        for batch_loads in split_by_arrival(pending, F.col("load"), batches).values():
            batch_id = self.table.next_batch()
            self.absorb(
                batch_id, df.join(batch_loads, load_id == batch_loads.load, "left_semi")
            )
            self._loads.add(batch_id, batch_loads)
        return self.table.current()

    def arrivals_of(self, keys: DataFrame) -> DataFrame:
        rows_in_key_range = self._arrivals.read().filter(
            build_key_range_filter(keys, self.table.key[0])
        )
        return null_safe_join(rows_in_key_range, keys, self.table.key, "left_semi")


def get_claims_table(warehouse: Warehouse, name: str = CLAIMS_TABLE) -> DerivedTable:
    return DerivedTable(
        warehouse, name, "warranty_claims", CURRENT_CLAIMS, ["claim_id"], current_claims
    )


def get_rule_history_table(warehouse: Warehouse) -> DerivedTable:
    return DerivedTable(
        warehouse,
        RULE_HISTORY_TABLE,
        "rule_changes",
        RULE_HISTORY,
        RULE_KEY,
        changes.rule_history,
    )


def upsert_claim_lines(
    sources: Sources, warehouse: Warehouse, batches: int = DEFAULT_BATCH_COUNT
) -> DataFrame:
    """Ingest new or changed daily claim loads and return one current row per claim."""
    require_columns(sources.claims, "warranty_claims", ["loaded_at"])
    return get_claims_table(warehouse).absorb_all(
        sources.claims, F.unix_date(utc_date("loaded_at")), batches
    )


def record_rule_history(
    sources: Sources, warehouse: Warehouse, batches: int = DEFAULT_BATCH_COUNT
) -> DataFrame:
    """Update the rule revision history. Late-arriving entries correct the adjacent validity periods."""
    load_id = F.expr(f"change_id DIV {ENTRIES_PER_LOAD}")
    return get_rule_history_table(warehouse).absorb_all(
        sources.rule_changes, load_id, batches
    )


def refresh_applicability(
    sources: Sources,
    warehouse: Warehouse,
    as_of_date: date,
    published: DataFrame | None = None,
) -> DataFrame:
    """Refresh the stored matches from the rule and vehicle change logs and return the added and removed matches.

    A new table is seeded with the snapshots' matches for ``as_of_date``, which are computed unless passed
    as ``published``. Matches published for a different date are rejected. Only keys changed since the last
    refresh are rematched. The delta is computed against the stored table, so a rerun finds no changes,
    even if the previous run was interrupted before committing its log offsets.
    """
    if published is not None and get_published_as_of_date(published) != as_of_date:
        published_date = get_published_as_of_date(published) or "an unknown day"
        raise ValueError(
            f"The published matches are those of {published_date}, not of {as_of_date}"
        )
    name = f"{APPLICABILITY_TABLE}_{as_of_date:%Y%m%d}"
    matches = resolve_applicability(
        sources.parts, sources.vehicles, sources.rules, as_of_date
    )
    table = KeyedTable(warehouse, name, matches.schema, MATCH_KEY)
    table.seed(matches if published is None else published)

    offsets_table = PartitionedTable(
        warehouse, f"{name}_positions", StructType.fromDDL(_LOG_OFFSETS_SCHEMA)
    )
    last_offsets = (
        offsets_table.partition(offsets_table.finished()[-1]).first()
        if offsets_table.finished()
        else (None, None)
    )
    end_offsets = [
        log.agg(F.max("change_id")).first()[0]
        for log in (sources.rule_changes, sources.vehicle_changes)
    ]
    rules = changes.apply_change_log(
        sources.rules, sources.rule_changes, RULE_KEY, last_offsets[0]
    )
    vehicles = changes.apply_change_log(
        sources.vehicles, sources.vehicle_changes, VEHICLE_KEY, last_offsets[1]
    )
    delta = changes.applicability_changes(
        table.current(), sources.parts, vehicles, rules, as_of_date
    )
    batch_id = table.next_batch()
    table.apply(batch_id, delta.withColumn("is_applicable", F.lit(True)))
    offsets_table.add(
        batch_id,
        create_single_row_df(warehouse.spark, _LOG_OFFSETS_SCHEMA, end_offsets),
    )
    return table.batch(batch_id).selectExpr(
        *MATCH_KEY, "IF(is_deleted, 'removed', 'added') AS change_kind"
    )
