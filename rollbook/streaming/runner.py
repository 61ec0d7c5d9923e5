"""Write streaming micro-batches to stored tables with exactly-once semantics."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rollbook.sources.keyed import KeyedTable
from rollbook.sources.tables import Table

# Duplicates can arrive arbitrarily late, so state never expires. RocksDB keeps it on disk instead of the heap,
# and changelog checkpointing saves only each micro-batch's changes. Session settings take precedence.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = threading.RLock()


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a named stream."""

    stream: str
    number: int
    rows: DataFrame

    @property
    def receipt(self) -> dict[str, int]:
        """The progress marker to commit atomically with this micro-batch's changes to a table."""
        return {f"stream:{self.stream}": self.number}

    def reached(self, table: Table) -> bool:
        """Return whether this micro-batch has already been committed to ``table``."""
        return table.state.progress.get(f"stream:{self.stream}", -1) >= self.number


def start_stream(
    stream_df: DataFrame,
    name: str,
    table: Table,
    process_batch: Callable[[MicroBatch], None],
    *,
    after: Callable[[], None] | None = None,
    output_mode: str = "append",
    trigger: Mapping[str, Any] | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` for each micro-batch not yet committed to ``table``.

    ``process_batch`` must commit :attr:`MicroBatch.receipt` to ``table``. Spark replays the last
    micro-batch after a failure, and this progress marker prevents it from being applied twice.
    The ``after`` callback runs after every micro-batch, including replays. The checkpoint is stored
    inside the table's folder so that the two cannot be separated.
    """

    def handle_batch(rows: DataFrame, batch_id: int) -> None:
        micro_batch = MicroBatch(name, batch_id, rows)
        table.refresh()
        if micro_batch.reached(table):
            # Stateful operators save their state only when their output is consumed.
            rows.write.format("noop").mode("append").save()
        else:
            process_batch(micro_batch)
            table.compact()
        if after:
            after()

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
    if trigger:
        writer = writer.trigger(**trigger)
    with starting_defaults(stream_df.sparkSession, STREAM_DEFAULTS):
        return writer.start(checkpointLocation=f"{table.path}/streams/{name}")


def start_upserts(
    aggregated_df: DataFrame,
    name: str,
    target: KeyedTable,
    trigger: Mapping[str, Any] | None,
) -> StreamingQuery:
    """Upsert a streaming aggregate into ``target``, writing only the groups updated by each micro-batch."""

    def upsert_batch(micro_batch: MicroBatch) -> None:
        target.upsert(micro_batch.rows, micro_batch.receipt)

    return start_stream(
        aggregated_df,
        name,
        target.table,
        upsert_batch,
        output_mode="update",
        trigger=trigger,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch within the context so that multiple actions do not rerun the stream's operators."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def starting_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so that a query started in the context inherits them."""
    with _start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
