"""Helpers for starting streaming queries with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trackframe.errors import ConcurrentWriteError
from trackframe.sources.versions import DraftVersion, publish

# State grows without bound when there is no watermark, so store it on executor disks rather than the heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a query copies when it starts.

    Every micro-batch commits every state partition regardless of size, so the default is one partition per core.
    """
    defaults = {
        **STATE_STORE_DEFAULTS,
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start(writer: DataStreamWriter, target: str, every: str | None) -> StreamingQuery:
    """Start a query with trigger interval ``every`` (e.g. ``"1 minute"``); if unset, process available data and stop."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.trigger(**trigger)
        .option("checkpointLocation", f"{target}/_checkpoint")
        .start()
    )


def publish_each_batch(
    stream_df: DataFrame,
    target: str,
    write_batch: Callable[[DataFrame, DraftVersion], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Write each micro-batch to a draft with ``write_batch``, publishing batch n as version n + 1 of ``target``.

    Spark may replay its last batch after a restart. If that version already exists, the write is skipped.
    """

    def write_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        with publish(batch_df.sparkSession, target) as draft:
            if draft.number == batch_id + 1:
                write_batch(batch_df, draft)
            elif draft.number == batch_id + 2:
                # A replayed batch must still be computed so that stateful operators commit their state for it.
                batch_df.write.format("noop").mode("append").save()
            else:
                raise ConcurrentWriteError(
                    f"{target} has versions that this stream didn't publish"
                )

    with _use_state_store_defaults(stream_df.sparkSession):
        return start(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(
                write_batch_idempotently
            ),
            target,
            every,
        )
