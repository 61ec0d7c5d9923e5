"""Pack token pieces into training sequences using best-two-fit bin packing.

Each sequence is filled greedily with the longest pieces that fit. If space remains, its shortest piece
is swapped for the two unpacked pieces that best fill the resulting gap (Friesen and Langston,
"Analysis of a compound bin packing algorithm", 1991). Pieces are distributed round-robin into pools of
bounded size, so each pool reflects the corpus's length distribution and can be packed independently.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.memory import releases_memory
from rollbook.operators.spread import MAX_TASKS

PIECES_PER_POOL = 8_192


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int,
    expected_pieces: int,
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset`` in that sequence.

    Each sequence holds at most ``capacity`` tokens, with no gaps between pieces. A ``length`` that is null
    or outside 1 to ``capacity`` raises an error. ``expected_pieces`` is an estimate used to choose the number
    of partitions. Pieces of equal length are packed in a deterministic order based on ``doc_id`` and
    ``piece``, and duplicate rows are packed separately. Existing ``sequence_id`` and ``offset`` columns are
    replaced; all others are preserved. Empty input returns an empty DataFrame.
    """
    pieces_df = pieces_df.drop("sequence_id", "offset")

    @releases_memory
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_id = TaskContext.get().partitionId() << 40
        for pool in _iter_pools(batches, pool_pieces):
            sequence_ids, offsets = best_two_fit(
                pool["length"].fill_null(0).to_numpy(), capacity
            )
            packed = pool.append_column(
                "sequence_id", [base_id + sequence_ids]
            ).append_column("offset", [offsets])
            yield from packed.to_batches()
            base_id += int(sequence_ids.max()) + 1

    num_partitions = min(
        max(math.ceil(expected_pieces / pool_pieces / 2), 1), MAX_TASKS
    )
    # Sort so that a retried task builds the same pools.
    partitioned_df = pieces_df.repartition(num_partitions).sortWithinPartitions(
        F.hash("doc_id"), "doc_id", "piece", "length"
    )
    return partitioned_df.mapInArrow(
        pack_partition, f"{pieces_df.schema.toDDL()}, sequence_id bigint, offset bigint"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and ordered ``doc_ids`` and ``offsets``."""
    grouped_df = packed_df.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    )
    ids_expr = "aggregate(parts.ids, X'', (before, ids) -> concat(before, ids)) AS ids"
    return grouped_df.selectExpr(
        "sequence_id", ids_expr, "parts.doc_id AS doc_ids", "parts.offset AS offsets"
    )


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based sequence ID and its offset within that sequence."""
    if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"Every piece must have from 1 to {capacity} tokens.")
    histogram = _LengthHistogram(lengths, capacity)
    placements = []
    sequence_id = 0
    while histogram.lengths:
        selected = histogram.fill(capacity)
        while len(selected) > 1 and (gap := capacity - sum(selected)):
            shortest = min(selected)
            if not (pair := histogram.best_pair(above=shortest, within=shortest + gap)):
                break
            selected.remove(shortest)
            selected += map(histogram.take, pair)
            histogram.put_back(shortest)
            selected += histogram.fill(capacity - sum(selected))
        placements += zip(
            selected, [sequence_id] * len(selected), accumulate(selected, initial=0)
        )
        sequence_id += 1

    placed_lengths, sequence_ids, offsets = (
        np.array(placements, np.int64).reshape(-1, 3).T
    )
    placement_indices = np.empty(len(lengths), np.int64)
    placement_indices[np.argsort(lengths, kind="stable")] = np.argsort(
        placed_lengths, kind="stable"
    )
    return sequence_ids[placement_indices], offsets[placement_indices]


class _LengthHistogram:
    """Counts of unpacked pieces by length."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.counts = np.bincount(lengths, minlength=capacity + 1)
        self.lengths = np.flatnonzero(self.counts).tolist()

    def take(self, length: int) -> int:
        self.counts[length] -= 1
        if not self.counts[length]:
            del self.lengths[bisect_left(self.lengths, length)]
        return length

    def put_back(self, length: int) -> None:
        if not self.counts[length]:
            insort(self.lengths, length)
        self.counts[length] += 1

    def fill(self, gap: int) -> list[int]:
        """Greedily take the longest pieces that fit in ``gap`` and return their lengths."""
        selected = []
        while num_fitting := bisect_right(self.lengths, gap):
            selected.append(self.take(self.lengths[num_fitting - 1]))
            gap -= selected[-1]
        return selected

    def best_pair(self, above: int, within: int) -> tuple[int, ...]:
        """Return the two lengths with the largest sum in ``(above, within]``, or ``()``. Ties favor the most even pair."""
        available = np.flatnonzero(self.counts[:within])
        shorter = available[: np.searchsorted(available, within // 2, "right")][::-1]
        longer = available[np.searchsorted(available, within - shorter, "right") - 1]
        sums = np.where(
            (longer > shorter) | (self.counts[shorter] > 1), shorter + longer, 0
        )
        if not len(sums) or sums.max() <= above:
            return ()
        return int(longer[sums.argmax()]), int(shorter[sums.argmax()])


def _iter_pools(
    batches: Iterator[pa.RecordBatch], pool_size: int
) -> Iterator[pa.Table]:
    """Yield pools of ``pool_size`` rows. The last may be up to 50% larger to avoid a small trailing pool."""
    buffered = []
    for batch in batches:
        pool = pa.Table.from_batches([*buffered, batch])
        while len(pool) > pool_size * 3 // 2:
            yield pool[:pool_size]
            pool = pool[pool_size:]
        buffered = pool.to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)
