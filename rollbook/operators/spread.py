"""Range partitioning and key salting to balance skewed data across tasks.

A single bounded sample of the input is used to compute boundaries for roughly equal-sized ranges
and to detect hot keys that would overload a task. These statistics only affect partitioning,
never query results.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from rollbook.functions.literals import array_literal, quoted

RANGE = "_range"
SALT = "_salt"
SORT_KEY = "_place"

ROWS_PER_TASK = 500_000
MIN_ROWS_PER_TASK = 10_000
MIN_TASKS = 4
MAX_TASKS = 65_536
SAMPLES_PER_TASK = 128
MAX_SAMPLES = 1_000_000
SALTS_PER_TASK = 4
SAMPLES_PER_SALT = 8

PLACES_PER_PARTITION = 3
"""Buckets per partition in ``gather``. Its tasks run several aggregations, so each gets fewer rows than usual."""

REMAINDER_SHARE = 0.05
"""Iterative operators finish in a single task once the remaining rows fit in this fraction of a task's capacity."""


def remainder_rows(rows_per_task: int = ROWS_PER_TASK) -> float:
    return rows_per_task * REMAINDER_SHARE


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that limits rows per task and uses as many cores as ``row_count`` justifies."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, row_count // MIN_ROWS_PER_TASK
    )
    return min(
        MAX_TASKS, max(MIN_TASKS, usable_cores, math.ceil(row_count / ROWS_PER_TASK))
    )


def with_bucket_index(
    df: DataFrame, value_expr: str, bounds: Column, num_bounds: int, output_col: str
) -> DataFrame:
    """Add ``output_col``, the number of sorted ``bounds`` that are at most the SQL expression ``value_expr``."""
    df = df.withColumns({"_bounds": bounds, output_col: F.lit(0)})
    for bit in reversed(range(num_bounds.bit_length())):
        step = 1 << bit
        condition = f"{value_expr} >= get(_bounds, {output_col} + {step - 1})"
        df = df.withColumn(
            output_col, F.expr(f"{output_col} + if({condition}, {step}, 0)")
        )
    return df.drop("_bounds")


@dataclass(frozen=True)
class DataDistribution:
    """Sampled distribution of rows over sort columns and join keys.

    Compute it from the cheapest representative DataFrame, usually a plain scan, and reuse it for
    any DataFrame derived from that one.
    """

    row_count: int
    tasks: int
    order: tuple[str, ...]
    order_type: str
    bounds: Sequence[tuple]
    """The inclusive lower bound of every range except the first."""
    has_hot_copies: bool
    """Whether duplicates of a single sort key are frequent enough to skew its range."""
    hot: Mapping[str, Mapping[int, int]]
    """For each key column, a mapping from the hash of each hot value to its salt count.

    Salt counts are proportional to value frequency, so their total is at most twice
    ``SALTS_PER_TASK`` per task or shuffle partition, regardless of the number of hot values.
    """

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order: Sequence[str] = (),
        keys: Sequence[str] = (),
        row_count: int | None = None,
    ) -> DataDistribution:
        """Estimate the distribution of ``df`` from a sample. Pass ``row_count``, if known, to avoid a count."""
        if row_count is None:
            row_count = df.count()
        tasks = compute_task_count(df.sparkSession, row_count)
        partitions = (
            max(tasks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
            if keys
            else tasks
        )
        target_samples = max(
            tasks * SAMPLES_PER_TASK, partitions * SALTS_PER_TASK * SAMPLES_PER_SALT
        )
        projected_df = df.selectExpr(
            *map(quoted, order), *(f"xxhash64({quoted(key)})" for key in keys)
        )
        sample = projected_df.sample(
            min(1.0, min(MAX_SAMPLES, target_samples) / max(row_count, 1)), seed=1
        ).collect()

        def compute_salt_counts(
            values: Iterable[Hashable], num_partitions: int
        ) -> dict:
            per_salt = max(
                SAMPLES_PER_SALT, len(sample) / num_partitions / SALTS_PER_TASK
            )
            return {
                value: math.ceil(count / per_salt)
                for value, count in Counter(values).items()
                if count > per_salt
            }

        sort_keys = [row[: len(order)] for row in sample]
        distinct_sort_keys = sorted(
            {sort_key for sort_key in sort_keys if None not in sort_key}
        )
        bound_indices = sorted(
            {len(distinct_sort_keys) * task // tasks for task in range(tasks)} - {0}
        )
        return cls(
            row_count=row_count,
            tasks=tasks,
            order=tuple(order),
            order_type=",".join(
                f"{quoted(name)}:{type_name}"
                for name, type_name in projected_df.dtypes[: len(order)]
            ),
            bounds=[distinct_sort_keys[index] for index in bound_indices],
            has_hot_copies=bool(order and compute_salt_counts(sort_keys, tasks)),
            hot={
                key: compute_salt_counts((row[index] for row in sample), partitions)
                for index, key in enumerate(keys, len(order))
            },
        )

    @property
    def ranges(self) -> int:
        return len(self.bounds) + 1

    def tag(self, df: DataFrame) -> DataFrame:
        """Add each row's range index, found by a binary search over the bounds."""
        bounds = array_literal(
            [dict(zip(self.order, bound)) for bound in self.bounds],
            f"struct<{self.order_type}>",
        )
        if len(self.order) == 1:
            sort_expr = quoted(self.order[0])
            bounds = bounds[self.order[0]]
        else:
            sort_expr = f"struct({', '.join(map(quoted, self.order))})"
        return with_bucket_index(df, sort_expr, bounds, len(self.bounds), RANGE)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Shuffle range n to partition n. Unlike ``repartitionByRange``, the bounds are the same on every run."""
        return self.tag(df).repartitionById(self.ranges, RANGE)

    def window(self) -> WindowSpec:
        """Return a window partitioned by range and ordered by the sort columns."""
        return Window.partitionBy(RANGE).orderBy(*self.order)

    def is_hot(self, key: str) -> str:
        """Return a SQL predicate that matches the hot values of ``key``."""
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.hot[key])
        return f"xxhash64({quoted(key)}) IN ({hashes})" if hashes else "false"

    def gather(self, df: DataFrame, key: str) -> DataFrame:
        """Add the bucket column ``_place`` and repartition by it, so groupings that include it need no further shuffle.

        Rows are bucketed by ``key``, except that hot keys are distributed across all buckets by their
        sort columns. Duplicate rows are co-located in both cases. If duplicates would overload a task,
        the repartition is skipped: the next aggregation then shuffles after partially aggregating them.
        """
        partitions = max(
            self.tasks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        num_buckets = min(
            PLACES_PER_PARTITION * partitions,
            max(self.tasks, self.row_count // MIN_ROWS_PER_TASK),
        )
        row_hash = F.when(
            F.expr(self.is_hot(key)), F.hash(*map(quoted, self.order))
        ).otherwise(F.hash(quoted(key)))
        bucket = F.pmod(row_hash, num_buckets)
        # Add the column after repartitioning to keep it out of the shuffle.
        return (
            df if self.has_hot_copies else df.repartitionById(num_buckets, bucket)
        ).withColumn(SORT_KEY, bucket)

    def salt(self, df: DataFrame, key: str) -> DataFrame:
        """Add ``_salt``, which ranges from 1 to the key's salt count for hot keys and is 0 for all other keys."""
        if not self.hot[key]:
            return df.withColumn(SALT, F.lit(0))
        salt_counts_df = _build_salt_lookup(
            df.sparkSession, list(self.hot[key].items())
        )
        # Hashing the partition id distributes even identical rows, and a retried task computes the same salts.
        salt_index = F.pmod(
            F.hash(F.spark_partition_id(), *map(quoted, df.columns)), SALT
        )
        return _join_salts(df, key, salt_counts_df).withColumn(
            SALT, F.coalesce(salt_index + 1, F.lit(0))
        )

    def lookup(
        self, df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
    ) -> DataFrame:
        """Join ``df`` to ``lookup_df``, which has one row per key, salting hot keys to avoid skew.

        Rows with a hot key are salted, and the matching lookup row is replicated for every salt. Spark's
        adaptive skew handling does not apply when ``lookup_df`` is an aggregate on the join key, which
        is the usual case here.

        Salting is skipped if Spark will already broadcast ``lookup_df``. Otherwise lookup rows are replicated
        with a join, because Spark's size estimates account for rows added by a join but not by an
        ``explode``. Broadcast decisions therefore include the replicas, whether sizes are estimated or measured.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"A lookup cannot be a {how} join.")
        if dict(df.dtypes)[key] != dict(lookup_df.dtypes)[key]:
            raise ValueError(
                f"Hot keys are known by their hash, so {key} must have one type on both sides."
            )
        if not self.hot[key] or _is_below_broadcast_threshold(lookup_df):
            return df.join(lookup_df, key, how)
        salt_pairs = [
            (key_hash, salt)
            for key_hash, count in self.hot[key].items()
            for salt in range(1, count + 1)
        ]
        replicated_df = _join_salts(
            lookup_df, key, _build_salt_lookup(df.sparkSession, salt_pairs)
        ).fillna(0, [SALT])
        return self.salt(df, key).join(replicated_df, [key, SALT], how).drop(SALT)


def _is_below_broadcast_threshold(df: DataFrame) -> bool:
    state = df.sparkSession._jsparkSession.sessionState()
    return (
        state.planner()
        .JoinSelection()
        .canBroadcastBySize(df._jdf.queryExecution().optimizedPlan(), state.conf())
    )


def _build_salt_lookup(
    spark: SparkSession, salt_pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    hashes, salts = zip(*salt_pairs)
    return spark.createDataFrame(
        pa.table(
            {"_hot": pa.array(hashes, pa.int64()), SALT: pa.array(salts, pa.int32())}
        )
    )


def _join_salts(df: DataFrame, key: str, salts_df: DataFrame) -> DataFrame:
    """Broadcast join ``salts_df`` on the hash of ``key``. It has at most ``2 * MAX_SAMPLES / SAMPLES_PER_SALT`` rows."""
    return df.join(
        F.broadcast(salts_df), F.xxhash64(quoted(key)) == F.col("_hot"), "left"
    ).drop("_hot")
