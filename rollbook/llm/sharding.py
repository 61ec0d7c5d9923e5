"""Shard rows using consistent hashing with bounded loads, in pure Spark SQL.

Each shard owns many points (virtual nodes) on a hash ring. A row is assigned to the first node clockwise
from the hash of its key. Shards have a fixed capacity, and rows overflow clockwise when their shard is
full (Mirrokni, Thorup and Zadimoghaddam, "Consistent hashing with bounded loads", 2018). This
guarantees balanced shards even under heavy key skew, and few rows move when a shard is added.

Overflow is computed from the row count of each arc of the ring, so the rows themselves are shuffled
only once, to number them in ring order.
"""

from __future__ import annotations

import hashlib
import math
from collections import deque
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.literals import array_literal, quoted
from rollbook.llm.corpus import checkpoint_and_cleanup
from rollbook.operators.ordering import POSITION, number_rows
from rollbook.operators.spread import with_bucket_index

VIRTUAL_NODES = 128

_RING_BITS = 32


class ShardRange(NamedTuple):
    """A contiguous range of rows starting at ``position`` on the ring and at ``slot`` within ``shard``."""

    position: int
    shard: int
    slot: int


def build_hash_ring(
    num_shards: int, virtual_nodes: int = VIRTUAL_NODES
) -> list[tuple[int, int]]:
    """Return all virtual nodes as (point, shard) in clockwise order. A shard's points are independent of other shards."""

    def hash_node(shard: int, node: int) -> int:
        return int.from_bytes(
            hashlib.blake2b(
                f"{shard}/{node}".encode(), digest_size=_RING_BITS // 8
            ).digest(),
            "big",
        )

    return sorted(
        (hash_node(shard, node), shard)
        for shard in range(num_shards)
        for node in range(virtual_nodes)
    )


def compute_shard_capacities(
    num_rows: int, num_shards: int, slack: float = 0.0
) -> list[int]:
    """Split a total capacity of ``num_rows * (1 + slack)``, rounded up, as evenly as possible across shards."""
    base_capacity, remainder = divmod(
        num_rows + math.ceil(num_rows * slack), num_shards
    )
    return [base_capacity + (shard < remainder) for shard in range(num_shards)]


def assign_shards(
    df: DataFrame,
    key_col: str,
    num_shards: int,
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` columns. Both are zero-based, and slots are consecutive within a shard.

    Without ``slack``, shard row counts differ by at most one. With it, a shard may exceed the mean by
    that fraction, and fewer rows overflow from their first node. Rows with equal keys stay together unless
    their shard fills up partway through them. Ties are broken by a hash of the whole row, so the result is
    independent of input order and partitioning. Null is treated as a regular key, and duplicate rows each
    get a slot. Empty input returns an empty DataFrame.

    All columns are shuffled and checkpointed, so pass IDs and a digest rather than long texts.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "Sharding needs at least one shard and virtual node, and no negative slack."
        )
    points, node_shards = zip(*build_hash_ring(num_shards, virtual_nodes))
    row_struct = F.struct(
        *(quoted(name) for name in df.columns if name.lower() not in ("shard", "slot"))
    )
    hashed_df = df.select(
        row_struct.alias("row"),
        F.xxhash64(quoted(key_col)).alias("hash"),
        F.xxhash64(row_struct.cast("string")).alias("tie"),
        F.monotonically_increasing_id().alias("copy"),
    )
    point_expr = f"shiftrightunsigned(hash, {64 - _RING_BITS})"
    with_arc_df = checkpoint_and_cleanup(
        with_bucket_index(
            hashed_df, point_expr, array_literal(points, "bigint"), len(points), "arc"
        )
    )
    arc_counts = dict(sorted(with_arc_df.groupBy("arc").count().collect()))
    numbered = number_rows(
        with_arc_df, ["arc", "hash", "tie", "copy"], sum(arc_counts.values())
    )

    shard_ranges = allocate_shard_ranges(
        arc_counts,
        node_shards,
        compute_shard_capacities(numbered.count, num_shards, slack),
    )
    range_starts = array_literal([r.position for r in shard_ranges], "bigint")
    with_range_df = with_bucket_index(
        numbered.rows, POSITION, range_starts, len(shard_ranges), "run"
    )
    shard = F.get(
        array_literal([r.shard for r in shard_ranges], "int"), F.col("run") - 1
    )
    slot_offset = F.get(
        array_literal([r.slot - r.position for r in shard_ranges], "bigint"),
        F.col("run") - 1,
    )
    return with_range_df.select(
        "row.*", shard.alias("shard"), (F.col(POSITION) + slot_offset).alias("slot")
    )


def allocate_shard_ranges(
    arc_counts: Mapping[int, int], node_shards: Sequence[int], capacities: Sequence[int]
) -> list[ShardRange]:
    """Allocate each arc's rows to shards, starting at the node that ends the arc.

    Every arc is processed once before any overflow. A range is split only when a shard fills up, so the
    number of ranges is at most the number of arcs plus the number of shards.
    """
    queue = deque(
        zip(arc_counts, arc_counts.values(), accumulate(arc_counts.values(), initial=1))
    )
    loads = [0] * len(capacities)
    shard_ranges = []
    while queue:
        node, count, position = queue.popleft()
        while loads[shard := node_shards[node % len(node_shards)]] == capacities[shard]:
            node += 1
        allocated = min(count, capacities[shard] - loads[shard])
        shard_ranges.append(ShardRange(position, shard, loads[shard]))
        loads[shard] += allocated
        if allocated < count:
            queue.append((node, count - allocated, position + allocated))
    return sorted(shard_ranges)


def write_shards(docs_df: DataFrame, assignments_df: DataFrame, path: str) -> None:
    """Write ``docs_df`` to a new Parquet dataset, partitioned by shard and sorted by slot from ``assignments_df``."""
    sharded_df = (
        docs_df.drop("shard", "slot")
        .dropDuplicates(["doc_id"])
        .join(assignments_df["doc_id", "shard", "slot"], "doc_id")
    )
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
