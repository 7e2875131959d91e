"""Helpers for running streaming queries with exactly-once micro-batch semantics."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from askmill.session import PARTITIONS_SETTING, session_settings, shuffle_partitions
from askmill.sources.store import Store

BatchHandler = Callable[[DataFrame, Store], None]

# These jobs accept arbitrarily late data, so their state is unbounded and must stay off the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_store_sink(
    stream: DataFrame,
    folder: str,
    handler: BatchHandler,
    *,
    output_mode: str = "append",
    every: str | None = None,
    reads_whole_batch: bool = False,
) -> StreamingQuery:
    """Apply each micro-batch to the store in ``folder`` using ``handler``, then commit it.

    Each commit records its batch id. If a run fails after committing but before Spark has
    checkpointed its progress, the replayed batch is detected by that id and skipped.

    If ``every`` is set to a trigger interval such as ``"1 minute"``, the query keeps running.
    Otherwise it stops after processing all available input.

    Each batch is materialized in a separate pass first. Set ``reads_whole_batch`` to skip that
    pass if ``handler`` always consumes the entire batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        # Coalescing needs no shuffle. It drops a sort order that Spark 4.1 fails to cache.
        batch_df = batch_df.coalesce(shuffle_partitions(spark)).persist()
        try:
            store = Store(spark, folder)
            is_replayed = batch_id == store.last_batch
            # Even a skipped batch must be computed, since that is what commits the streaming state.
            if is_replayed or not reads_whole_batch:
                batch_df.count()
            if is_replayed:
                return
            if batch_id != store.last_batch + 1:
                raise RuntimeError(
                    f"The saved progress in {folder} does not match its tables."
                )
            # Spark disables adaptive execution for stateful streams, but the handler runs batch queries.
            with session_settings(spark, {"spark.sql.adaptive.enabled": "true"}):
                handler(batch_df, store)
            store.publish(batch_id)
        finally:
            batch_df.unpersist()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    session = stream.sparkSession
    defaults = {**STATE_SETTINGS, PARTITIONS_SETTING: str(shuffle_partitions(session))}
    missing_settings = {
        name: value
        for name, value in defaults.items()
        if session.conf.get(name, None) is None
    }
    with session_settings(session, missing_settings):
        return writer.option("checkpointLocation", f"{folder}/_progress").start()


def deduplicate_stream(stream: DataFrame, key: Sequence[str] = ("id",)) -> DataFrame:
    """Deduplicate the stream by ``key``. Rows that share a key must be identical.

    Spark's streaming deduplication has no map-side step, so it would shuffle all duplicates of a
    row to one task. To limit skew, each task first deduplicates within its own Arrow batches.
    """
    key = list(key)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key)).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(key, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(key)
