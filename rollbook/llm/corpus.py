"""Helpers for reading, measuring and filtering a corpus, and for checkpointing intermediate results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.spread import DataDistribution
from rollbook.session import materialize, materialize_with_metric

WHITE_SPACE = r"\x20\x09-\x0D"
"""Word separator characters, for use inside a regex character class."""

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class CorpusSize(NamedTuple):
    rows: int
    bytes: int
    longest: int
    """Size of the longest text in bytes."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or folder ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def measure_corpus(docs: DataFrame) -> CorpusSize:
    """Compute corpus size statistics in a single scan. Operators use them to partition their work."""
    text_bytes = F.octet_length(text_or_empty())
    return CorpusSize(
        *(
            metric or 0
            for metric in docs.agg(
                F.count("*"), F.sum(text_bytes), F.max(text_bytes)
            ).first()
        )
    )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already sets a limit.

    Spark's default is 64 MB, and each task holds several off-heap copies of a batch.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "8m")


def filter_documents_by_id(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``doc_id`` in ``ids_df``, with all columns. Rows with a null id are dropped."""
    filtered_df = docs.join(
        ids_df.select("doc_id"), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id"])
    return filtered_df.to(docs.schema)


def sample_by_hash(df: DataFrame, key: str, max_rows: int, seed: int = 0) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest ``key`` hashes, prefiltering to reduce the sort input."""
    key_hash = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 62))
    fraction = min(1.0, 2 * max_rows / max(df.count(), 1))
    return (
        df.filter(key_hash < int(fraction * (1 << 62)))
        .orderBy(key_hash)
        .limit(max_rows)
    )


def lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, splitting skewed keys. ``df`` should be cheap to scan."""
    return DataDistribution.of(df, keys=[join_key]).lookup(df, lookup_df, join_key, how)


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and delete its upstream shuffle files."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df.select("*"))


def checkpoint_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Checkpoint like :func:`checkpoint_and_cleanup` and compute an aggregate ``metric`` in the same pass."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize_with_metric(df, metric)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """For DataFrames created in this context, delete shuffle files after an action instead of waiting for GC."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
