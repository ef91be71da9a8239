"""Exactly-once streaming sink for keyed tables.

After a restart, Spark replays a micro-batch with the same batch ID and the same rows, and a
keyed table applies each batch ID only once.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from partsflow.sources.incremental import KeyedTable

# Late data is always accepted (no watermark), so state is never evicted and must be kept off-heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LiveTable:
    """A keyed table and the streaming query that updates it."""

    table: KeyedTable
    query: StreamingQuery

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return the table's current rows."""
        self.query.awaitTermination()
        return self.table.current()


@contextmanager
def _apply_state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store settings the user has not set. A query copies them when it starts."""
    unset_keys = [key for key in STATE_STORE_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_streaming_sink(
    updates_df: DataFrame,
    table: KeyedTable,
    write_batch: Callable[[int, DataFrame], None],
    every: str | None = None,
) -> LiveTable:
    """Start a query that passes each micro-batch to ``write_batch``, which must write ``table`` as its last step.

    ``every`` is the trigger interval, such as "1 minute". If omitted, the query processes all available
    data and stops. The checkpoint is stored alongside the table so the two stay in sync.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.awaits(batch_id):
            write_batch(batch_id, batch_df)
        else:
            # Spark only commits a batch's state once its rows have been consumed.
            batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        updates_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _apply_state_store_conf(updates_df.sparkSession):
        return LiveTable(
            table, writer.option("checkpointLocation", table.progress_folder).start()
        )
