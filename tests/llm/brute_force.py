"""Brute-force Python reference implementations of the corpus operators, for small inputs."""

from __future__ import annotations

import re
import string
from fractions import Fraction
from itertools import combinations, groupby

import numpy as np

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def cluster_by_links(
    ids: list[int | None], edges: list[tuple[int, int]]
) -> list[tuple[int | None, int]]:
    """Return (minimum ID in the connected component, node degree) for each row."""
    components = [{node} for node in range(len(ids))]
    degrees = [0] * len(ids)
    for a, b in edges:
        degrees[a] += 1
        degrees[b] += 1
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    min_ids = [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
    return list(zip(min_ids, degrees))


def cluster_by_jaccard(
    rows: list[tuple], threshold: Fraction = Fraction(3, 4), shingle_size: int = 5
) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        tokens = words((text or "").translate(_LOWER))
        shingle_sets.append(
            {
                " ".join(tokens[i : i + shingle_size])
                for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
            }
        )

    def is_similar(a: set, b: set) -> bool:
        overlap = len(a & b)
        return overlap > 0 and overlap >= threshold * (len(a) + len(b) - overlap)

    pairs = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    ids = [doc_id for doc_id, _ in rows]
    return [
        (doc_id, len(shingles), *assignment)
        for doc_id, shingles, assignment in zip(
            ids, shingle_sets, cluster_by_links(ids, pairs)
        )
    ]


def cluster_by_cosine(rows: list[tuple], threshold: float = 0.9) -> list[tuple]:
    valid_indices = [
        i
        for i, (_, v) in enumerate(rows)
        if v and None not in v and np.isfinite(v).all() and any(v)
    ]
    pairs = []
    for dimensions in {len(rows[i][1]) for i in valid_indices}:
        indices = [i for i in valid_indices if len(rows[i][1]) == dimensions]
        matrix = np.array([rows[i][1] for i in indices], np.float64)
        squared_norms = (matrix * matrix).sum(axis=1)
        is_similar = np.triu(
            matrix @ matrix.T / np.sqrt(np.outer(squared_norms, squared_norms))
            >= threshold,
            1,
        )
        pairs += [(indices[a], indices[b]) for a, b in zip(*np.nonzero(is_similar))]
    ids = [vec_id for vec_id, _ in rows]
    assignments = zip(ids, cluster_by_links(ids, pairs))
    return [
        (vec_id, degree, min_id, vec_id is not None and vec_id == min_id)
        for vec_id, (min_id, degree) in assignments
    ]


def without_repeats(
    rows: list[tuple], window: int = 100
) -> dict[int | None, tuple[int, list, bytes]]:
    """Remove duplicate substrings and return (original byte length, removed spans, remaining bytes) by ID."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        dict(rows).items(), key=lambda row: (row[0] is None, row[0])
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results[doc_id] = (
            len(data),
            spans,
            bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        )
    return results


def find_rule_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_source_targets(
    sizes: dict[str | None, int], weight_pattern: tuple = (5, 2, 1)
) -> dict[str | None, Fraction]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: weight_pattern[rank % len(weight_pattern)]
        for rank, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: Fraction(remaining_budget * weight, sum(uncapped_weights.values()))
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped_weights
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return {**targets, **capped}
        capped |= newly_capped


def count_tokens_per_sequence(placements: list[tuple[int, int, int]]) -> list[int]:
    """Count tokens per sequence from (sequence, offset, length) tuples, asserting that pieces are contiguous."""
    token_counts = []
    for _, pieces in groupby(sorted(placements), key=lambda piece: piece[0]):
        token_counts.append(0)
        for _, offset, length in pieces:
            assert offset == token_counts[-1]
            token_counts[-1] += length
    return token_counts
