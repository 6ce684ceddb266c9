"""Run a streaming query until all available data has been processed."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from wardline.session import scoped_settings
from wardline.sources.scratch import short_lived_scratch
from wardline.sources.tables import BatchedTable, Table

BatchWriter = Callable[[DataFrame, int], None]
BatchListener = Callable[[Table, int], None]

# Keyed state never expires, so store it on disk in RocksDB and checkpoint only the changelog.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_log = logging.getLogger(__name__)


def process_available_batches(
    stream: DataFrame,
    target: Table,
    writer: BatchWriter,
    on_batch: BatchListener | None = None,
) -> None:
    """Call `writer` for each micro-batch available since the checkpoint of `target`, then stop.

    A batch is committed after `writer` and `on_batch` return. If interrupted before then, it is
    replayed with the same ID, so `writer` must be idempotent. Exceptions from either callback are
    re-raised unwrapped.
    """
    if target.has_lost_progress():
        raise RuntimeError(
            f"{target.name} has rows but no checkpoint. Restore the two together."
        )
    errors: list[Exception] = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            with short_lived_scratch():
                writer(batch_df, batch_id)
            _log.info("Wrote batch %d of %s", batch_id, target.name)
            if on_batch:
                on_batch(target, batch_id)
        except Exception as exc:
            errors.append(exc)
            raise

    query = (
        target.unseen(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", target.checkpoint.path)
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if not errors:
            raise
    finally:
        query.stop()
    if errors:
        raise errors[0]
    target.register()


def process_aggregate_batches(
    updates: DataFrame,
    target: BatchedTable,
    writer: BatchWriter,
    on_batch: BatchListener | None,
) -> None:
    """Run `process_available_batches` on a streaming aggregation.

    Each batch contains the updated groups. Spark commits state as the batch is consumed, so
    `writer` must read the entire batch exactly once.
    """

    def write_once(batch_df: DataFrame, batch_id: int) -> None:
        if target.has_batch(batch_id):
            batch_df.write.format("noop").mode("append").save()
            return
        # Spark disables AQE for stateful streams; re-enable it because downstream writes need it.
        with scoped_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            writer(batch_df, batch_id)

    with scoped_settings(updates.sparkSession, ROCKSDB_STATE_CONF):
        process_available_batches(updates, target, write_once, on_batch)
