"""Read feeds as Parquet file streams from a location's inbox."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.sources.feeds import SCHEMAS
from rollbook.sources.files import Folder
from rollbook.sources.tables import Location
from rollbook.specs import ORD

INBOX = "inbox"
MAX_MICRO_BATCH_BYTES = 8 << 30


def read_inbox(
    location: Location, feed: str, max_bytes: int | None = MAX_MICRO_BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files that arrive under ``inbox/<feed>``, using the feed's declared schema.

    Each micro-batch reads the oldest files up to ``max_bytes``, and at least one file. The rest are deferred.
    """
    Folder(location.spark, location.path).make(f"{INBOX}/{feed}")
    reader = location.spark.readStream.schema(SCHEMAS[feed])
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(location.child(f"{INBOX}/{feed}"), recursiveFileLookup=True)


def thin_repeats(stream_df: DataFrame) -> DataFrame:
    """Deduplicate rows by ``ord`` within each Arrow batch, without state or a shuffle.

    Streaming deduplication shuffles all duplicates of a row to one task. Running this step first
    limits skew when a stuck producer resends one row until it dominates the feed. It does not
    affect job results. A stream without ``ord`` has no duplicates and is returned unchanged.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[ORD].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return (
        stream_df.mapInArrow(deduplicate_batches, stream_df.schema)
        if ORD in stream_df.columns
        else stream_df
    )
