"""Sketches for approximate distinct counts, frequent values and membership tests on large columns."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.literals import quoted

MAX_SKETCHES = 8_192

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14

# A block is four 64-bit words and a 64-bit block number: 40 bytes for 12 values.
_WORDS = ("word_0", "word_1", "word_2", "word_3")
_VALUES_PER_BLOCK = 12
_FEW_BLOCKS = 250_000


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Cap the partition count of ``df``, because a single task merges one sketch per partition."""
    return df.coalesce(MAX_SKETCHES)


def distinct_sketch(value: Column) -> Column:
    """Return an aggregate that builds a mergeable HyperLogLog sketch of the non-null values."""
    # Hash the values first, because sketches ignore empty strings.
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _HLL_PRECISION
    )


def frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """Return values that make up about ``share`` or more of a column's non-null values, with an estimated ``count``.

    Each task keeps one Misra-Gries sketch, so the column is scanned once and never shuffled. Regardless
    of row order, the frequency error is below ``0.1 * share``, so every value with a frequency of at
    least ``share`` is reported, and none below ``0.8 * share``.
    """
    k = math.ceil(2 / share)
    max_items_tracked = math.ceil(50 / share)
    return (
        coalesce_for_sketching(df.select(column).dropna())
        .selectExpr(
            "count(*) AS total",
            f"approx_top_k({quoted(column)}, {k}, {max_items_tracked}) AS top",
        )
        .selectExpr("total", "inline(top)")
        .filter(F.col("count") >= 0.9 * share * F.col("total"))
        .select(F.col("item").alias(column), "count")
    )


@dataclass(frozen=True)
class MembershipFilter:
    """A blocked Bloom filter stored as a DataFrame, so it can scale beyond a single machine.

    Each value sets two bits in each word of one block. This takes 3.4 bytes per value, with no
    false negatives and a false positive rate of about 0.05%.
    """

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(cls, df: DataFrame, column: str, row_count: int) -> MembershipFilter:
        """Build a filter from ``column``, sized for ``row_count`` values."""
        block_count = max(1, math.ceil(row_count / _VALUES_PER_BLOCK))
        word_aggs = [
            F.expr(f"bit_or({_bit_mask_sql(index)}) AS {word}")
            for index, word in enumerate(_WORDS)
        ]
        return cls(
            _with_bloom_hashes(df, column, block_count)
            .groupBy("block")
            .agg(*word_aggs),
            block_count,
        )

    def screen(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Return the distinct values of ``column``, with ``output_col`` false for definite non-members."""
        has_all_bits = " AND ".join(
            f"(~{word} & ({_bit_mask_sql(index)})) = 0"
            for index, word in enumerate(_WORDS)
        )
        if self.block_count <= _FEW_BLOCKS:
            probes_df = _with_bloom_hashes(
                df.select(column).distinct(), column, self.block_count
            )
        else:
            # With many blocks, each has few values, so one shuffle by block covers both deduplication and the join.
            by_block = _with_bloom_hashes(df, column, self.block_count).groupBy("block")
            probes_df = by_block.agg(F.inline(F.collect_set(F.struct(column, "_bits"))))
        might_contain = F.expr(has_all_bits).eqNullSafe(True)
        return probes_df.join(self.blocks, "block", "left").select(
            column, might_contain.alias(output_col)
        )


def _with_bloom_hashes(df: DataFrame, column: str, block_count: int) -> DataFrame:
    quoted_col = quoted(column)
    return df.selectExpr(
        quoted_col,
        f"pmod(xxhash64({quoted_col}), {block_count}) AS block",
        f"xxhash64(1, {quoted_col}) AS _bits",
    )


def _bit_mask_sql(word_index: int) -> str:
    return " | ".join(
        f"shiftleft(1L, int(shiftright(_bits, {12 * word_index + offset}) & 63))"
        for offset in (0, 6)
    )
