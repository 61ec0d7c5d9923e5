"""Operations over a global sort order that avoid moving all rows to a single partition.

Rows are range-partitioned by the sort key. Each range is processed independently, and one aggregate
per range, such as its row count, is carried forward to subsequent ranges.

Range sizes are computed in one of two ways. For plain scans, :func:`number_rows` and
:func:`number_feed` count them up front from the sort column and persist nothing. For the output
of a join or a parser, :func:`number_arrivals` evaluates the rows once and materializes them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.literals import array_literal, quoted
from rollbook.operators.spread import RANGE, DataDistribution
from rollbook.session import materialize_with_metric

POSITION = "position"
CHUNK = "chunk_no"

_ROWS_PER_BLOCK = 2_048


@dataclass(frozen=True)
class NumberedRows:
    """Rows with a ``position`` from 1 to ``count``. Partitions are in position order."""

    rows: DataFrame
    count: int


@dataclass(frozen=True)
class ChunkedRows:
    """Numbered rows with a 1-based ``chunk_no``. Chunks never span partitions."""

    rows: DataFrame
    count: int

    def agg(self, *exprs: Column) -> DataFrame:
        """Aggregate to one row per chunk without an extra shuffle, keeping partitions in chunk order."""
        return self.rows.groupBy(RANGE, CHUNK).agg(*exprs).drop(RANGE)


def number_rows(
    rows: DataFrame, order_by: str | Sequence[str], row_count: int | None = None
) -> NumberedRows:
    """Number rows by ``order_by``, whose values must be unique. Rows are shuffled once, when the result is evaluated."""
    spread = DataDistribution.of(
        rows, [order_by] if isinstance(order_by, str) else order_by, row_count=row_count
    )
    offsets = _compute_range_offsets(rows, spread)
    return NumberedRows(
        _ranks_to_positions(
            _rank_within_ranges(spread.arrange(rows), spread), offsets
        ).drop(RANGE),
        offsets[-1],
    )


def number_feed(
    rows: DataFrame, spread: DataDistribution, *, may_repeat: bool = True
) -> NumberedRows:
    """Like :func:`number_rows`, but deduplicate a feed on its single integer sort column.

    The distinct count shuffles the sort column. Set ``may_repeat=False`` to skip it if the values are unique.
    """
    offsets = (
        _compute_distinct_range_offsets(rows, spread)
        if may_repeat
        else _compute_range_offsets(rows, spread)
    )
    return NumberedRows(
        _ranks_to_positions(_deduplicate_and_rank(rows, spread), offsets).drop(
            RANGE, "_next"
        ),
        offsets[-1],
    )


def chunk_rows(
    rows: DataFrame, order_by: str, chunk_size: int, row_count: int | None = None
) -> ChunkedRows:
    """Like :func:`number_rows`, but also group every ``chunk_size`` consecutive rows into a chunk.

    Each range boundary is first aligned to the first chunk boundary in that range. This takes
    an extra scan of the sort column but avoids a second shuffle of the full rows.
    """
    initial_spread = DataDistribution.of(rows, [order_by], row_count=row_count)
    offsets = _compute_range_offsets(rows, initial_spread)
    # Spark applies this limit in every task before the shuffle.
    leading_rows_df = _rank_within_ranges(
        initial_spread.tag(rows.select(order_by)), initial_spread
    ).filter(f"_rank <= {chunk_size}")
    chunk_starts_df = _ranks_to_positions(leading_rows_df, offsets).filter(
        f"{POSITION} > 1 AND pmod({POSITION} - 1, {chunk_size}) = 0"
    )
    boundaries = sorted(chunk_starts_df.select(F.col(POSITION) - 1, order_by).collect())

    aligned_spread = replace(
        initial_spread, bounds=[(first_value,) for _, first_value in boundaries]
    )
    numbered_df = _ranks_to_positions(
        _rank_within_ranges(aligned_spread.arrange(rows), aligned_spread),
        [0, *(offset for offset, _ in boundaries), offsets[-1]],
    )
    return ChunkedRows(
        numbered_df.withColumn(CHUNK, F.expr(f"({POSITION} - 1) div {chunk_size} + 1")),
        offsets[-1],
    )


def number_arrivals(rows: DataFrame, spread: DataDistribution) -> NumberedRows:
    """Deduplicate incoming rows and number them in the sort order of ``spread``.

    Rows with the same sort key are treated as duplicate deliveries. ``rows`` is evaluated once and
    materialized, so the input can be expensive to compute and the result is cheap to reuse.
    """
    numbered, _ = number_accepted(rows, spread, F.lit(True))
    return numbered


def number_accepted(
    rows: DataFrame, spread: DataDistribution, condition: Column
) -> tuple[NumberedRows, DataFrame]:
    """Like :func:`number_arrivals` for rows matching ``condition``. Also return the deduplicated rejected rows from the same pass."""
    ranked_df = _deduplicate_and_rank(
        rows.withColumn("_accepted", condition), spread, "_accepted"
    )
    # The last rank in a range is its size. Unlike a count, collect_set is idempotent under task retries.
    last_ranks = F.expr(
        f"collect_set(if(_accepted AND _next IS NULL, array({RANGE}, _rank), NULL))"
    )
    ranked_df, range_sizes = materialize_with_metric(ranked_df, last_ranks)
    offsets = _cumulative_offsets(dict(map(tuple, range_sizes)), spread)
    temp_cols = (RANGE, "_accepted", "_rank", "_next")
    numbered = NumberedRows(
        _ranks_to_positions(ranked_df.filter("_accepted"), offsets).drop(*temp_cols),
        offsets[-1],
    )
    return numbered, ranked_df.filter("NOT _accepted").drop(*temp_cols)


def _compute_range_offsets(rows: DataFrame, spread: DataDistribution) -> list[int]:
    return _cumulative_offsets(
        dict(spread.tag(rows.select(*spread.order)).groupBy(RANGE).count().collect()),
        spread,
    )


def _compute_distinct_range_offsets(
    rows: DataFrame, spread: DataDistribution
) -> list[int]:
    """Compute offsets from distinct counts, using 64-bit bitmaps to deduplicate values and reduce shuffle size."""
    (order_by,) = spread.order
    bitmaps_df = (
        spread.tag(rows.select(order_by))
        .groupBy(RANGE, F.shiftright(order_by, 6))
        .agg(F.expr(f"bit_or(shiftleft(1L, int({quoted(order_by)} & 63))) AS bits"))
    )
    return _cumulative_offsets(
        dict(
            bitmaps_df.dropna().groupBy(RANGE).agg(F.sum(F.bit_count("bits"))).collect()
        ),
        spread,
    )


def _cumulative_offsets(
    range_sizes: dict[int, int], spread: DataDistribution
) -> list[int]:
    """Return the starting offset of each range, followed by the total row count."""
    return list(
        accumulate(
            (range_sizes.get(index, 0) for index in range(spread.ranges)), initial=0
        )
    )


def _rank_within_ranges(tagged_df: DataFrame, spread: DataDistribution) -> DataFrame:
    return tagged_df.withColumn("_rank", F.row_number().over(spread.window()))


def _deduplicate_and_rank(
    rows: DataFrame, spread: DataDistribution, *partition_cols: str
) -> DataFrame:
    """Deduplicate on the sort key, adding each row's ``_rank`` and the ``_next`` sort key within its range.

    Rows that differ in ``partition_cols`` are ranked separately.
    """
    if spread.has_hot_copies:
        rows = rows.dropDuplicates(list(spread.order))
    sort_key = (
        F.struct(*spread.order) if len(spread.order) > 1 else F.col(spread.order[0])
    )
    null_key_error = F.raise_error(
        F.lit(f"Rows without {', '.join(spread.order)} cannot be numbered.")
    )
    window = Window.partitionBy(RANGE, *partition_cols).orderBy(*spread.order)
    return (
        spread.arrange(rows)
        .withColumns(
            {
                "_rank": F.dense_rank().over(window),
                "_next": F.lead(sort_key).over(window),
            }
        )
        .filter(~F.coalesce(sort_key, null_key_error).eqNullSafe(F.col("_next")))
    )


def _ranks_to_positions(ranked_df: DataFrame, offsets: Sequence[int]) -> DataFrame:
    """Convert ranks to global positions. Fail if a range exceeds its counted size, which would duplicate positions."""
    offsets_array = array_literal(offsets, "bigint")
    position = F.get(offsets_array, RANGE) + F.col("_rank")
    range_end = F.get(offsets_array, F.col(RANGE) + 1)
    input_changed_error = F.raise_error(
        F.lit("The rows changed while they were being numbered.")
    )
    return ranked_df.withColumn(
        POSITION, F.when(position <= range_end, position).otherwise(input_changed_error)
    ).drop("_rank")


def with_preceding_max(
    rows: DataFrame, order_by: str, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``: the maximum struct of the integer ``columns`` over all preceding rows by ``order_by``.

    The value is null for the first row. If ``columns`` starts with ``order_by``, this is equivalent to ``lag``.
    """
    spread = DataDistribution.of(rows, [order_by])
    value = F.struct(*columns)
    max_by_range = dict(spread.tag(rows).groupBy(RANGE).agg(F.max(value)).collect())
    prefix_maxima, running_max = [], None
    for index in range(spread.ranges):
        prefix_maxima.append(running_max and running_max.asDict())
        running_max = max(
            filter(None, (running_max, max_by_range.get(index))), default=None
        )
    max_before_range = F.get(
        array_literal(prefix_maxima, rows.select(*columns).schema.simpleString()), RANGE
    )
    max_within_range = F.max(value).over(
        spread.window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spread.arrange(rows)
        .withColumn(output_col, F.greatest(max_within_range, max_before_range))
        .drop(RANGE)
    )


def with_trailing_values(
    rows: DataFrame, value: Column, window_size: int, output_col: str
) -> DataFrame:
    """Add ``output_col``: an array of ``value`` for the current and ``window_size - 1`` preceding rows, latest first.

    ``rows`` must have consecutive positions. Rows are partitioned into small blocks, and the last rows
    of each block are replicated to the next so that windows can cross block boundaries.
    """
    block_size = max(_ROWS_PER_BLOCK, window_size)
    block_start = f"{POSITION} - pmod({POSITION}, {block_size})"
    in_overlap = f"pmod({POSITION}, {block_size}) > {block_size - window_size}"
    blocks = F.expr(
        f"explode(if({in_overlap}, array({block_start}, {block_start} + {block_size}), array({block_start})))"
    )
    window = (
        Window.partitionBy("_block").orderBy(POSITION).rowsBetween(1 - window_size, 0)
    )
    return (
        rows.withColumn("_block", blocks)
        .withColumn(output_col, F.reverse(F.collect_list(value).over(window)))
        .filter(f"_block = {block_start}")
        .drop("_block")
    )


def top_k_by_key(rows: DataFrame, key: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``key``, with ``position`` 1 for the highest."""
    top_df = rows.orderBy(F.desc(key)).limit(k)
    sorted_df = top_df.agg(
        F.sort_array(
            F.collect_list(F.struct(key, F.struct("*").alias("row"))), asc=False
        ).alias("top")
    )
    return sorted_df.selectExpr("posexplode(top)").selectExpr(
        f"pos + 1L AS {POSITION}", "col.row.*"
    )


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row by ``order_by`` for each key, using partial aggregation before the shuffle."""
    columns = rows.columns
    non_key_cols = dict.fromkeys(
        column for column in (*order_by, *columns) if column not in key
    )
    first_rows_df = rows.groupBy(*key).agg(
        F.min(F.struct(*non_key_cols)).alias("_first")
    )
    return first_rows_df.select(*key, "_first.*").select(*columns)
