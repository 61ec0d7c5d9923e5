"""Exact set similarity join over the small collection of sets in one tile.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join"
(2017). Posting lists are split into blocks by set size and sorted by token position, so a probe can
skip the rest of a block once an entry fails the position filter. When a set is similar to one already
probed, its overlaps are computed incrementally from that set's, using only the tokens that differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from rollbook.llm.arrays import (
    offsets_to_parent_indices,
    ranges,
    find_run_offsets,
    mix64,
)

_UNKNOWN = -1


@dataclass(frozen=True)
class Tile:
    """A collection of sets sorted by ascending size.

    Each set stores only the tokens that also occur elsewhere in the corpus, in global token order.
    Its omitted tokens are treated as sorting before the stored ones.
    """

    sizes: np.ndarray
    tokens: np.ndarray
    bounds: np.ndarray
    owned: np.ndarray
    """For each stored token, whether this tile is responsible for pairs that have it as their first common token."""
    sides: np.ndarray
    """Join side of each set: 0 for a self-join, or 1 and -1 for the two sides of a join between collections."""

    def listed(self, set_id: int) -> slice:
        return slice(self.bounds[set_id], self.bounds[set_id + 1])


def min_required_overlap(size, other_size, threshold: Fraction):
    """Return the minimum overlap for sets of these sizes to reach a Jaccard similarity of ``threshold``."""
    return -(
        -(size + other_size)
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )


def find_similar_sets(
    tile: Tile, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (set index, indices of similar earlier sets) for each set with at least one match."""
    _, tokens = np.unique(tile.tokens, return_inverse=True)
    index = _SkipIndex(tile, tokens, threshold)
    bitmap = _MembershipBitmap(tokens, tile.bounds)
    # Sets with the same MinHash are likely to be similar.
    cache_keys = list(
        zip(
            tile.sides.tolist(),
            np.minimum.reduceat(mix64(tile.tokens), tile.bounds[:-1]).tolist(),
        )
    )
    overlap_cache = {}
    for probe in reversed(range(len(tile.sizes))):
        candidates = index.candidates(probe)
        if not len(candidates):
            continue
        probe_tokens = tokens[tile.listed(probe)]
        is_owned = tile.owned[tile.listed(probe)]
        first_common = bitmap.held(
            probe_tokens[: np.flatnonzero(is_owned)[-1] + 1], candidates
        ).argmax(axis=0)
        candidates = candidates[is_owned[first_common]]
        if not len(candidates):
            continue
        overlaps = bitmap.overlaps(
            probe_tokens, candidates, overlap_cache.get(cache_keys[probe])
        )
        overlap_cache[cache_keys[probe]] = probe_tokens, overlaps
        is_similar = overlaps[candidates] >= min_required_overlap(
            tile.sizes[probe], tile.sizes[candidates], threshold
        )
        if is_similar.any():
            yield probe, candidates[is_similar]


class _SkipIndex:
    """Inverted index keyed by side and owned token. Posting lists are blocked by set size, then sorted by position."""

    def __init__(self, tile: Tile, tokens: np.ndarray, threshold: Fraction):
        self.tile = tile
        self.tokens = tokens
        self.threshold = threshold
        self.stride = int(tile.sizes[-1]) + 1
        set_ids = offsets_to_parent_indices(tile.bounds)
        sizes = tile.sizes[set_ids]
        self.remaining = tile.bounds[1:][set_ids] - np.arange(len(tokens))
        # A set is only probed by sets at least as large, so its index prefix can be shorter than its probe prefix.
        entries = np.flatnonzero(
            tile.owned
            & (self.remaining >= min_required_overlap(sizes, sizes, threshold))
        )
        set_ids = set_ids[entries]
        positions = sizes[entries] - self.remaining[entries]
        keys = self._list_keys(tokens[entries], tile.sides[set_ids]) + sizes[entries]
        order = np.lexsort((positions, keys))
        self.holders = set_ids[order]
        self.blocks = find_run_offsets(keys[order])
        self.block_keys = keys[order][self.blocks[:-1]]
        self.entry_keys = (
            offsets_to_parent_indices(self.blocks) * self.stride + positions[order]
        )

    def _list_keys(self, tokens: np.ndarray, sides: np.ndarray) -> np.ndarray:
        return (3 * tokens + sides + 1) * self.stride

    def candidates(self, probe: int) -> np.ndarray:
        """Return earlier sets that share an owned token with ``probe`` and pass the size and position filters."""
        token_slice = self.tile.listed(probe)
        probe_size = int(self.tile.sizes[probe])
        is_owned = self.tile.owned[token_slice]
        list_keys = self._list_keys(
            self.tokens[token_slice][is_owned], -self.tile.sides[probe]
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        min_size = -(-probe_size * numerator // denominator)
        max_sizes = np.minimum(
            probe_size,
            self.remaining[token_slice][is_owned]
            * (numerator + denominator)
            // numerator
            - probe_size,
        )
        first_blocks = self.block_keys.searchsorted(list_keys + min_size)
        blocks = ranges(
            first_blocks,
            np.maximum(
                self.block_keys.searchsorted(list_keys + max_sizes, "right")
                - first_blocks,
                0,
            ),
        )

        sizes = self.block_keys[blocks] % self.stride
        starts = self.blocks[blocks]
        max_positions = sizes - min_required_overlap(probe_size, sizes, self.threshold)
        ends = self.entry_keys.searchsorted(
            blocks * self.stride + max_positions, "right"
        )
        return np.flatnonzero(
            np.bincount(self.holders[ranges(starts, ends - starts)])[:probe]
        )


class _MembershipBitmap:
    """Set membership matrix with one bit per (token, set) pair."""

    def __init__(self, tokens: np.ndarray, bounds: np.ndarray):
        self.sets = len(bounds) - 1
        self.masks = (1 << np.arange(self.sets) % 8).astype(np.uint8)
        self.bits = np.zeros((tokens.max() + 1, self.sets // 8 + 1), np.uint8)
        set_ids = offsets_to_parent_indices(bounds)
        np.add.at(
            self.bits.reshape(-1),
            tokens * self.bits.shape[1] + set_ids // 8,
            self.masks[set_ids],
        )

    def held(self, tokens: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        return (self.bits[tokens].take(set_ids // 8, axis=1) & self.masks[set_ids]) != 0

    def count(self, tokens: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        return self.held(tokens, set_ids).sum(axis=0, dtype=np.int32)

    def overlaps(
        self,
        tokens: np.ndarray,
        set_ids: np.ndarray,
        cached: tuple[np.ndarray, np.ndarray] | None,
    ) -> np.ndarray:
        """Return each set's overlap with ``tokens``, or ``_UNKNOWN`` for sets not in ``set_ids``.

        ``cached`` optionally holds a similar set's tokens and overlaps for incremental computation.
        """
        overlaps = np.full(self.sets, _UNKNOWN, np.int32)
        if cached is not None:
            cached_tokens, cached_overlaps = cached
            added = np.setdiff1d(tokens, cached_tokens, True)
            removed = np.setdiff1d(cached_tokens, tokens, True)
            if len(added) + len(removed) < len(tokens):
                cached_ids = set_ids[cached_overlaps[set_ids] != _UNKNOWN]
                set_ids = set_ids[cached_overlaps[set_ids] == _UNKNOWN]
                overlaps[cached_ids] = (
                    cached_overlaps[cached_ids]
                    + self.count(added, cached_ids)
                    - self.count(removed, cached_ids)
                )
        overlaps[set_ids] = self.count(tokens, set_ids)
        return overlaps
