"""Incrementally update parts applicability from a stream of vehicle configuration changes."""

from pyspark.sql import DataFrame

from partsflow.operators.changes import VEHICLE_KEY, get_latest_changes
from partsflow.operators.matching import MATCH_KEY, TRACE_NAMES, match
from partsflow.sources.incremental import KeyedTable, PartitionedTable
from partsflow.sources.warehouse import Warehouse
from partsflow.streaming.sink import LiveTable, start_streaming_sink

APPLICABILITY_TABLE = "live_parts_applicability"


def stream_applicability(
    vehicle_changes_df: DataFrame,
    active_rules_df: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> LiveTable:
    """Replace a vehicle's matches whenever a change to it arrives.

    The streaming state holds the latest change per VIN, so a late-arriving change cannot overwrite a
    newer one. Each batch is staged before matching to give the matcher accurate size statistics. The
    rules are snapshotted on the first run and never refreshed.
    """
    active_rules_df = warehouse.write_once(
        f"{APPLICABILITY_TABLE}_rules", active_rules_df
    )
    latest_changes_df = get_latest_changes(vehicle_changes_df, VEHICLE_KEY)
    staging_table = PartitionedTable(
        warehouse, f"{APPLICABILITY_TABLE}_arrivals", latest_changes_df.schema
    )

    def match_vehicles(vehicles_df: DataFrame) -> DataFrame:
        return (
            match(
                active_rules_df,
                vehicles_df.filter("NOT is_deleted"),
                vehicle_columns=["vin", "last_change_id"],
            )
            .withColumnsRenamed({**TRACE_NAMES, "last_change_id": "change_id"})
            .select(*MATCH_KEY, "change_id")
            .distinct()
        )

    table = KeyedTable(
        warehouse,
        APPLICABILITY_TABLE,
        match_vehicles(staging_table.read()).schema,
        VEHICLE_KEY,
    )

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        staging_table.replace(batch_id, batch_df)
        vehicles_df = staging_table.partition(batch_id)
        table.replace_keys(batch_id, vehicles_df, match_vehicles(vehicles_df))

    return start_streaming_sink(latest_changes_df, table, write_batch, every)
