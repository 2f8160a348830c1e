"""Write micro-batches to a store with exactly-once semantics."""

from collections.abc import Callable
from contextlib import AbstractContextManager, suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daybook.session import setting
from daybook.sources.store import Transaction, Store, WriteConflictError

# Retry limit for a micro-batch that conflicts with a concurrent writer, such as a compaction.
MAX_CONFLICT_RETRIES = 3


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager:
    """Use the RocksDB state store for streams started inside a ``with`` block.

    The default store holds all state on the heap and copies it for every micro-batch.
    """
    provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    return setting(spark, "spark.sql.streaming.stateStore.providerClass", provider)


def start_stream(
    stream: DataFrame,
    store: Store,
    name: str,
    apply_batch: Callable[[DataFrame, Transaction], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``apply_batch(batch, txn)`` for each micro-batch.

    The batch ID is committed atomically with the batch's writes, making replays after a restart
    idempotent. Spark's checkpoint is kept inside the store, under the stream's ``name``, so that
    the checkpoint and the data stay together.

    Operations in ``apply_batch`` are not pushed down to the source, so apply filters and column
    projections to ``stream`` first.
    """
    last_batch_key = f"last batch of {name}"

    def write_idempotently(batch: DataFrame, batch_id: int) -> None:
        with store.change() as txn:
            if batch_id <= txn.before.notes.get(last_batch_key, -1):
                # The batch must still be computed, or Spark's state would fall behind the tables.
                batch.write.format("noop").mode("append").save()
            else:
                apply_batch(batch, txn)
                txn.note(last_batch_key, batch_id)

    def write_with_retries(batch: DataFrame, batch_id: int) -> None:
        for _ in range(MAX_CONFLICT_RETRIES):
            with suppress(WriteConflictError):
                return write_idempotently(batch, batch_id)
        return write_idempotently(batch, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(write_with_retries)
        .outputMode(output_mode)
        .option("checkpointLocation", store.root.child("_streams").child(name).path)
        .trigger(**trigger)
        .start()
    )
