"""Backfill a streaming job by replaying stored input tables, unmodified, as micro-batches."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.functions.literals import array_literal, quoted
from rollbook.operators.spread import (
    MAX_TASKS,
    MIN_TASKS,
    DataDistribution,
    with_bucket_index,
)
from rollbook.session import run_concurrently
from rollbook.sources.feeds import AT_LEAST_ONCE_FEEDS, read_feed
from rollbook.sources.files import Folder
from rollbook.sources.tables import Location
from rollbook.specs import ORD
from rollbook.streaming.inbox import (
    MAX_MICRO_BATCH_BYTES,
    INBOX,
    read_inbox,
    thin_repeats,
)
from rollbook.streaming.runner import starting_defaults

MIN_MICRO_BATCHES = 3
INPUT_BYTES_PER_STATE_PARTITION = 256 << 20

_MAX_BIGINT = 2**63 - 1


def backfill(
    start_query: Callable[..., StreamingQuery],
    location: Location,
    data_dir: str,
    feeds: Sequence[str],
    ascending: str | None = None,
    delivery_bytes: int = MAX_MICRO_BATCH_BYTES,
) -> None:
    """Replay all rows of ``feeds`` through ``start_query`` in micro-batches of about ``delivery_bytes``.

    Micro-batches are ordered by the ``ascending`` column if given, and are unordered otherwise. Halfway
    through, the query is stopped and restarted from its checkpoint. Unless the session sets the
    shuffle partition count, the number of state partitions is derived from the input size.

    Each table in ``data_dir`` is ingested once per location: a rerun processes only the micro-batches
    left over from an interrupted run.
    """
    spark = location.spark
    folder = Folder(location.spark, location.path)
    outbox = (
        f"outbox/{uuid.uuid5(uuid.NAMESPACE_URL, Folder(spark, data_dir).path).hex}"
    )
    input_bytes = sum(
        Folder(spark, f"{data_dir}/{feed}.parquet").size() for feed in feeds
    )
    num_batches = max(MIN_MICRO_BATCHES, math.ceil(input_bytes / delivery_bytes))
    num_partitions = min(
        MAX_TASKS,
        max(MIN_TASKS, math.ceil(input_bytes / INPUT_BYTES_PER_STATE_PARTITION)),
    )

    def stage_feed(feed: str) -> None:
        if folder.exists(f"{outbox}/{feed}"):
            return
        df = read_feed(spark, data_dir, feed)
        tmp_dir = f"{outbox}/draft-{uuid.uuid4().hex}"
        _assign_micro_batches(df, ascending, num_batches).write.parquet(
            location.child(tmp_dir), partitionBy="delivery"
        )
        folder.move(tmp_dir, f"{outbox}/{feed}")

    def has_duplicate_skew() -> bool:
        at_least_once_dfs = (
            read_feed(spark, data_dir, feed)
            for feed in feeds
            if feed in AT_LEAST_ONCE_FEEDS
        )
        return any(
            DataDistribution.of(df, [ORD]).has_hot_copies for df in at_least_once_dfs
        )

    needs_local_dedup, *_ = run_concurrently(
        spark, has_duplicate_skew, *(partial(stage_feed, feed) for feed in feeds)
    )
    # Disable the size limit: splitting a micro-batch further by file would break row ordering.
    streams = [read_inbox(location, feed, max_bytes=None) for feed in feeds]
    if needs_local_dedup:
        streams = [thin_repeats(stream_df) for stream_df in streams]
    for batch_ids in (range(num_batches // 2), range(num_batches // 2, num_batches)):
        with starting_defaults(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            query = start_query(*streams, location)
        try:
            for batch_id in batch_ids:
                for feed in feeds:
                    if folder.exists(
                        pending_dir := f"{outbox}/{feed}/delivery={batch_id}"
                    ):
                        folder.move(pending_dir, f"{INBOX}/{feed}/{uuid.uuid4().hex}")
                _process_all_available(query)
        finally:
            query.stop()


def _process_all_available(query: StreamingQuery) -> None:
    """Drain the inbox. Wait twice, since the first wait may rely on a listing started before the new files arrived."""
    query.processAllAvailable()
    query.processAllAvailable()


def _assign_micro_batches(
    df: DataFrame, ascending: str | None, num_batches: int
) -> DataFrame:
    """Add the micro-batch index as ``delivery``, such that each task writes to only a few output partitions."""
    if ascending is None:
        offset = (
            F.xxhash64("_metadata.file_name", "_metadata.file_block_start")
            % num_batches
        )
        return df.withColumn(
            "delivery",
            F.pmod(
                offset + F.col("_metadata.row_index") % MIN_MICRO_BATCHES, num_batches
            ),
        )
    percentiles = array_literal(
        [i / num_batches for i in range(1, num_batches)], "double"
    )
    upper_bounds = (
        df.agg(F.percentile_approx(ascending, percentiles, 30 * num_batches)).first()[0]
        or []
    )
    splits = [bound + 1 for bound in upper_bounds if bound < _MAX_BIGINT]
    bucketed_df = with_bucket_index(
        df, quoted(ascending), array_literal(splits, "bigint"), len(splits), "delivery"
    )
    return bucketed_df.hint("rebalance", "delivery")
