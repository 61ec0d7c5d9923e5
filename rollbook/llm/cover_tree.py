"""Cover trees for cosine similarity search, with a dual-tree traversal that finds all similar pairs.

See Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor" (2006). Distances are
Euclidean between unit vectors, so a cosine similarity of ``c`` is a distance of ``sqrt(2 - 2c)``.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from rollbook.llm.arrays import offsets_to_parent_indices, ranges, find_run_offsets

DISTANCE_TOLERANCE = 1e-6
"""Safety margin for distance bound checks, chosen to exceed floating-point rounding error."""

_BLOCK_SIZE = 128
_COSINE_TOLERANCE = 1e-12


def cosine_to_euclidean(cosine):
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rescale to float64 with a maximum magnitude near 1 so squaring cannot overflow. Power-of-two scaling is exact."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def build_epsilon_net(points: np.ndarray, radius: float) -> np.ndarray:
    """Return the index of a centre within ``radius`` of each point. Centres are points more than ``radius`` apart.

    The first point is always a centre, and no centre comes after a point assigned to it.
    """
    min_cosine = 1 - radius**2 / 2
    assignments = np.zeros(len(points), np.int64)
    centres = np.zeros(1, np.int64)
    for start in range(1, len(points), _BLOCK_SIZE):
        cosines = points[start : start + _BLOCK_SIZE] @ points[centres].T
        assignments[start : start + _BLOCK_SIZE] = centres[cosines.argmax(axis=1)]
        uncovered = start + np.flatnonzero(cosines.max(axis=1) < min_cosine)
        while len(uncovered):
            centre, remaining = uncovered[0], uncovered[1:]
            is_covered = points[remaining] @ points[centre] >= min_cosine
            assignments[centre] = assignments[remaining[is_covered]] = centre
            centres = np.append(centres, centre)
            uncovered = remaining[~is_covered]
    return assignments


@dataclass
class CoverTree:
    """Array-backed cover tree in which each node covers a contiguous range of vectors and is centred on the first."""

    ids: np.ndarray
    vectors: np.ndarray
    first_level: np.ndarray
    """The first level at which each vector is a centre. Level ``n`` has a covering radius of ``2 / 2 ** n``."""

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> CoverTree:
        points = normalize_vectors(vectors)
        order = np.arange(len(ids))
        first_level = np.where(order == 0, 0, -1)
        level = 0
        while (first_level < 0).any():
            level += 1
            radius = 2 / 2**level
            offsets = np.append(np.flatnonzero(first_level >= 0), len(ids))
            for node in np.flatnonzero(np.diff(offsets) > 1):
                start = offsets[node]
                members = order[offsets[node] : offsets[node + 1]]
                within_tolerance = (
                    cosine_to_euclidean((points[members] @ points[members[0]]).min())
                    < DISTANCE_TOLERANCE
                )
                assignments = (
                    np.arange(len(members))
                    if within_tolerance
                    else build_epsilon_net(points[members], radius)
                )
                sort_indices = np.argsort(assignments, kind="stable")
                members[:] = members[sort_indices]
                first_level[
                    start + find_run_offsets(assignments[sort_indices])[1:-1]
                ] = level
        return cls(ids[order], vectors[order], first_level)

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(
            buffer, ids=self.ids, vectors=self.vectors, first_level=self.first_level
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        return cls(**np.load(io.BytesIO(data)))

    def levels(self, num_levels: int) -> list[Level]:
        """Return the first ``num_levels`` levels. Beyond the tree's depth, every vector is a singleton node."""
        points = normalize_vectors(self.vectors)
        levels = []
        for level in range(num_levels):
            offsets = np.append(np.flatnonzero(self.first_level <= level), len(points))
            distances = np.linalg.norm(
                points - points[offsets[offsets_to_parent_indices(offsets)]], axis=1
            )
            levels.append(
                Level(points, offsets, np.maximum.reduceat(distances, offsets[:-1]))
            )
        return levels


@dataclass(frozen=True)
class Level:
    points: np.ndarray
    bounds: np.ndarray
    radii: np.ndarray
    """The actual maximum distance from each node's centre to its vectors."""

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        return self.points[self.bounds[nodes]]

    def spans(self, nodes: np.ndarray) -> np.ndarray:
        return np.stack([self.bounds[nodes], self.bounds[nodes + 1]])

    def children(
        self, nodes: np.ndarray, next_level: Level
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the children of ``nodes`` in ``next_level`` and the number of children per node."""
        starts, stops = np.searchsorted(next_level.bounds, self.spans(nodes))
        return ranges(starts, stops - starts), stops - starts


def find_similar_spans(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Find every (left, right) vector pair with cosine similarity of at least ``threshold``, exactly once.

    Yields pairs of (starts, stops) arrays: every vector in a left span matches every vector in the
    corresponding right span. Node pairs that are too far apart given their radii are pruned, those in
    which all vectors match are emitted as whole spans, and only the rest are expanded.
    """
    depth = int(max(left.first_level.max(), right.first_level.max())) + 1
    levels = list(zip(left.levels(depth), right.levels(depth)))
    max_distance = float(cosine_to_euclidean(threshold))

    def traverse(
        level: int,
        left_nodes: np.ndarray,
        right_nodes: np.ndarray,
        is_candidate: np.ndarray,
    ):
        left_level, right_level = levels[level]
        cosines = left_level.centres(left_nodes) @ right_level.centres(right_nodes).T
        prune_distance = (
            max_distance
            + DISTANCE_TOLERANCE
            + left_level.radii[left_nodes].max()
            + right_level.radii[right_nodes]
        )
        is_candidate &= cosines >= 1 - prune_distance * prune_distance / 2

        row, column = np.divmod(
            np.flatnonzero(is_candidate & (cosines >= threshold - _COSINE_TOLERANCE)),
            len(right_nodes),
        )
        left_spans = left_level.spans(left_nodes[row])
        right_spans = right_level.spans(right_nodes[column])
        cosine = cosines[row, column]
        is_match = (
            cosine_to_euclidean(cosine)
            + left_level.radii[left_nodes[row]]
            + right_level.radii[right_nodes[column]]
            + DISTANCE_TOLERANCE
            <= max_distance
        )
        if level == depth - 1:
            is_match[~is_match] = (
                _cosine_similarities(
                    left.vectors[left_spans[0, ~is_match]],
                    right.vectors[right_spans[0, ~is_match]],
                )
                >= threshold
            )
        if is_match.any():
            is_candidate[row[is_match], column[is_match]] = False
            yield left_spans[:, is_match], right_spans[:, is_match]

        left_active = is_candidate.any(axis=1)
        right_active = is_candidate.any(axis=0)
        if level < depth - 1 and left_active.any():
            left_next, right_next = levels[level + 1]
            left_nodes, left_child_counts = left_level.children(
                left_nodes[left_active], left_next
            )
            right_nodes, right_child_counts = right_level.children(
                right_nodes[right_active], right_next
            )
            parent_mask = is_candidate[left_active].take(
                np.repeat(np.flatnonzero(right_active), right_child_counts), axis=1
            )
            parents = np.repeat(np.arange(len(left_child_counts)), left_child_counts)
            # Pruning uses the largest radius in a block, so group nodes with similar radii.
            for block in np.array_split(
                np.argsort(left_next.radii[left_nodes], kind="stable"),
                len(left_nodes) // _BLOCK_SIZE + 1,
            ):
                yield from traverse(
                    level + 1,
                    left_nodes[block],
                    right_nodes,
                    parent_mask[parents[block]],
                )

    return traverse(
        0, np.zeros(1, np.int64), np.zeros(1, np.int64), np.ones((1, 1), bool)
    )


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute cosine similarity from the original vectors, avoiding normalization error for pairs near the threshold."""
    left = _rescale_vectors(left)
    right = _rescale_vectors(right)
    return _rowwise_dot(left, right) / np.sqrt(
        _rowwise_dot(left, left) * _rowwise_dot(right, right)
    )
