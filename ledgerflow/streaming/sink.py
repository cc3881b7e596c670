"""Commit each micro-batch of a stream to a store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgerflow.sources.snapshots import SnapshotTransaction, Store


def commit_each_batch(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[SnapshotTransaction, DataFrame], object],
) -> DataStreamWriter:
    """Return an unstarted writer that runs `process_batch` and commits one snapshot per batch.

    The caller sets the trigger and starts the query. The batch ID is committed along with the
    tables, so a batch replayed after a crash is detected and changes nothing. An aggregated stream
    emits only the groups that changed, and `process_batch` must read such a batch exactly once.
    """
    last_batch_key = f"last_batch:{name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.latest().progress.get(last_batch_key, -1):
            # A replayed batch must still be executed for Spark to rebuild its aggregation state.
            batch.write.format("noop").mode("append").save()
            return
        with store.commit() as txn:
            process_batch(txn, batch)
            txn.progress[last_batch_key] = batch_id

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    return writer.option("checkpointLocation", store.folder.resolve(f"_streams/{name}"))


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. A later call resumes from the checkpoint."""
    writer.trigger(availableNow=True).start().awaitTermination()
