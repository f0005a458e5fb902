"""Run streaming queries with idempotent micro-batch writes."""

from collections.abc import Callable
from threading import Event, Lock

from pyspark.sql import DataFrame

from newsloom.session import by_default
from newsloom.sources.tables import Table

# Takes a micro-batch and its label, an idempotency key that is stable across replays.
BatchHandler = Callable[[DataFrame, str], object]

# Aggregation state never expires, so use RocksDB to keep it on executor disk, off the JVM heap.
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_stream(
    stream: DataFrame,
    batch_handler: BatchHandler,
    position: str,
    every_s: float | None = None,
    output_mode: str = "append",
    on_idle: Callable[[], object] | None = None,
) -> None:
    """Run ``batch_handler`` on each micro-batch, resuming from the checkpoint at ``position``.

    The query triggers every ``every_s`` seconds or, if that is None, processes the available data
    and stops. ``on_idle`` runs after each interval without a batch, never concurrently with one.
    """
    lock, batch_received = Lock(), Event()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint, so include the query ID to keep labels unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with lock:
            batch_received.set()
            batch_handler(batch_df, f"{query_id}-{batch_id}")

    periodic_trigger = {"processingTime": f"{every_s} seconds"}
    trigger = {"availableNow": True} if every_s is None else periodic_trigger
    writer = stream.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    with by_default(stream.sparkSession, STATE_STORE_SETTING, ROCKSDB_STATE_STORE):
        query = writer.trigger(**trigger).start(checkpointLocation=position)
    try:
        while on_idle and every_s and not query.awaitTermination(every_s):
            with lock:
                if not batch_received.is_set():
                    on_idle()
                batch_received.clear()
        query.awaitTermination()
    finally:
        query.stop()


def upsert_streaming_aggregate(
    agg_df: DataFrame, table: Table, position: str, every_s: float | None
) -> None:
    """Upsert the changed groups of a streaming aggregate into a keyed table.

    The rows are running totals, so replaying a batch is idempotent without a label.
    """
    run_stream(
        agg_df, lambda batch_df, _: table.upsert(batch_df), position, every_s, "update"
    )
