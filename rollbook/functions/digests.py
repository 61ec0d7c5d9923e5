"""Digests for checking dataset equality without a row-by-row comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.literals import quoted


def content_digest(columns: Sequence[str]) -> Column:
    """Return an order-independent aggregate digest that is equal for groups with the same multiset of rows.

    The digest is a struct of the row count (``rows``) and the sums of two independent 64-bit row
    hashes. Each task partially aggregates them, so it shuffles three numbers per group of any size.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_args = ", ".join(
        f"{quoted(column)} IS NULL, {quoted(column)}" for column in columns
    )
    sum_exprs = [
        f"sum(CAST(xxhash64({seed}, {hash_args}) AS decimal(28))) AS sum_{seed}"
        for seed in (1, 2)
    ]
    return F.expr(f"struct(count(*) AS rows, {', '.join(sum_exprs)})")
