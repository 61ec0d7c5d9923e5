"""Per-shard suffix arrays built by induced sorting (SA-IS), and permuted longest common prefix (LCP) arrays.

See Nong, Zhang and Chan, "Linear suffix array construction by almost pure induced-sorting" (2009),
and Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array" (2009).
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rollbook.llm.arrays import lengths_to_offsets, ranges, find_run_offsets

_PENDING = -1
_SHORT_RUN_LENGTH = 48
_MAX_COMPARISON_WIDTH = 1 << 12
_COMPARISON_BATCH_BYTES = 1 << 22


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of the byte array ``text``, in lexicographic suffix order."""
    symbols = np.zeros(len(text) + 1, np.int16)
    symbols[:-1] = text.astype(np.int16) + 1
    return _sort_suffixes(symbols)[1:] if len(text) else np.empty(0, np.int32)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes with SA-IS. ``symbols`` must end with a unique zero sentinel."""
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_positions = np.flatnonzero(is_lms)
    substring_order = _induced_sort(symbols, is_s_type, lms_positions)
    sorted_lms = substring_order[is_lms[substring_order]]
    ranks = _rank_lms_substrings(
        symbols, lms_positions, (np.cumsum(is_lms, dtype=np.int32) - 1)[sorted_lms]
    )
    if ranks.max() + 1 < len(ranks):
        sorted_lms = lms_positions[_sort_suffixes(ranks)]
    return _induced_sort(symbols, is_s_type, sorted_lms)


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (those smaller than the next suffix). The last suffix is S-type."""
    run_offsets = find_run_offsets(symbols)
    run_symbols = symbols[run_offsets[:-1]]
    return np.repeat(
        np.append(run_symbols[:-1] < run_symbols[1:], True), np.diff(run_offsets)
    )


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Rank the substrings between consecutive leftmost S-type (LMS) positions, given their sort ``order``."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order] + 1
    differs = (lengths[1:] != lengths[:-1]) | (
        symbols[starts[1:]] != symbols[starts[:-1]]
    )
    candidates = np.flatnonzero(~differs)
    if len(candidates):
        sizes = lengths[candidates]
        mismatches = (
            symbols[ranges(starts[candidates], sizes)]
            != symbols[ranges(starts[candidates + 1], sizes)]
        )
        differs[candidates] = np.logical_or.reduceat(
            mismatches, lengths_to_offsets(sizes)[:-1]
        )
    ranks = np.empty(len(order), np.int32)
    ranks[order] = lengths_to_offsets(differs)
    return ranks


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Place LMS suffixes at their bucket tails, then induce L-type suffixes forwards and S-type suffixes backwards."""
    size = len(symbols)
    type_counts = np.bincount(
        2 * symbols.astype(np.int32) + is_s_type, minlength=2 * int(symbols.max()) + 2
    )
    bucket_offsets = lengths_to_offsets(type_counts)[::2]
    is_s_slot = np.repeat(np.arange(len(type_counts)) % 2 == 1, type_counts)

    # The backward scan is implemented as a forward scan with the slots and the alphabet mirrored.
    mirrored_symbols = symbols.max() - symbols
    mirrored_starts = size - bucket_offsets[:0:-1]

    # An unused slot holds suffix 0, which has no predecessor and so induces nothing.
    slots = np.where(is_s_slot, np.int32(0), np.int32(_PENDING))
    _append(
        slots[::-1],
        mirrored_starts.copy(),
        mirrored_symbols[lms_positions[::-1]],
        lms_positions[::-1],
    )
    _scan(
        slots,
        bucket_offsets[:-1].copy(),
        np.insert(np.where(is_s_type, -1, symbols)[:-1], 0, -1),
    )

    slots[1:][is_s_slot[1:]] = _PENDING
    mirrored_slots = slots[::-1].copy()
    _scan(
        mirrored_slots,
        mirrored_starts,
        np.insert(np.where(is_s_type, mirrored_symbols, -1)[:-1], 0, -1),
    )
    return mirrored_slots[::-1].copy()


def _scan(
    slots: np.ndarray, bucket_heads: np.ndarray, predecessor_buckets: np.ndarray
) -> None:
    """Scan ``slots`` once, appending each suffix's predecessor to its bucket unless the bucket index is negative.

    All slots before the next pending one are resolved, so that run is induced in one vectorized
    step. For short runs, such as those caused by a repeated symbol, a plain loop is faster.
    """
    slots_view = memoryview(slots)
    heads_view = memoryview(bucket_heads)
    buckets_view = memoryview(predecessor_buckets)
    start, run_length = 0, 0
    while start < len(slots):
        lookahead = slots[start : start + 4 * run_length + 1_024]
        min_index = int(lookahead.argmin())
        run_length = min_index if lookahead[min_index] == _PENDING else len(lookahead)
        if run_length >= _SHORT_RUN_LENGTH:
            suffixes = lookahead[:run_length]
            target_buckets = predecessor_buckets.take(suffixes)
            valid_indices = (target_buckets >= 0).nonzero()[0]
            _append(
                slots,
                bucket_heads,
                target_buckets.take(valid_indices),
                suffixes.take(valid_indices) - 1,
            )
            start += run_length
            continue
        for suffix in slots_view[start : start + _SHORT_RUN_LENGTH]:
            if (bucket := buckets_view[suffix]) >= 0:
                slots_view[heads_view[bucket]] = suffix - 1
                heads_view[bucket] += 1
        start += _SHORT_RUN_LENGTH


def _append(
    slots: np.ndarray,
    bucket_heads: np.ndarray,
    buckets: np.ndarray,
    suffixes: np.ndarray,
) -> None:
    """Write ``suffixes``, in order, to the next free slots of their ``buckets``."""
    order = buckets.argsort(kind="stable")
    buckets = buckets.take(order).astype(np.intp)
    # Each bucket starts after all slots of earlier buckets, so a running maximum gives consecutive positions within each.
    indices = np.arange(len(order))
    positions = np.maximum.accumulate(bucket_heads.take(buckets) - indices) + indices
    slots[positions] = suffixes.take(order)
    np.add.at(bucket_heads, buckets, 1)


def compute_permuted_lcp(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the LCP length in bytes of each suffix and the previous entry in ``suffixes``, in text order.

    If both suffixes are preceded by the same byte, the value is one less than at the previous position. Only
    the remaining (irreducible) positions are compared directly, and their values sum to O(n log n).
    """
    size = len(text)
    previous_suffixes = np.empty(size, np.int32)
    previous_suffixes[suffixes] = np.insert(suffixes, 0, size)[:-1]
    preceding_bytes = np.concatenate([[-1], text[:-1], [-2]], dtype=np.int16)
    irreducible = np.flatnonzero(
        preceding_bytes[:size] != preceding_bytes[previous_suffixes]
    )
    match_ends = np.zeros(size, np.int32)
    match_ends[irreducible] = irreducible + _match_lengths(
        text, irreducible, previous_suffixes[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _match_lengths(text: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    padded = np.pad(text, (0, _MAX_COMPARISON_WIDTH))
    limits = len(text) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    width = 16
    while len(active):
        windows = sliding_window_view(padded, width)
        matched_lengths = lengths[active]
        mismatches = (
            windows[left[active] + matched_lengths]
            != windows[right[active] + matched_lengths]
        )
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = mismatches[np.arange(len(active)), first_mismatch]
        lengths[active] = matched_lengths + np.where(
            has_mismatch, first_mismatch, width
        )
        active = active[~has_mismatch & (lengths[active] < limits[active])]
        width = min(
            2 * width,
            _MAX_COMPARISON_WIDTH,
            max(16, _COMPARISON_BATCH_BYTES // max(len(active), 1)),
        )
    return np.minimum(lengths, limits)
