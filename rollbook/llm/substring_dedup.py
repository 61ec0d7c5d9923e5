"""Exact substring deduplication using one suffix array per shard.

A suffix array only finds duplicates within its shard, so identical text windows must be co-located.
A window's *anchor* is its minimizer: the short substring with the lowest hash. Identical windows
have identical anchors, so a window with a unique anchor can be skipped. The remaining windows are
partitioned by a *route* key that identifies a document containing their anchor. Adjacent windows
usually share a route and are shuffled together as one *passage*.

A skewed route that exceeds the shard size is salted into parts. Each part is deduplicated locally,
and the remaining windows are rerouted using longer anchors. The longest anchor is the whole window;
a route then contains copies of a single window and each part keeps only one, so the iteration terminates.
Hashes are only used for partitioning. Equality is decided by comparing bytes.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import (
    from_binary,
    offsets_to_parent_indices,
    iter_text_slices,
    find_run_offsets,
    mix64,
)
from rollbook.llm.corpus import (
    lookup,
    measure_corpus,
    checkpoint_with_metric,
    select_texts,
)
from rollbook.llm.shared_keys import KEY_BITS, find_shared_keys
from rollbook.llm.suffix_array import compute_permuted_lcp, build_suffix_array

SHARD_BYTES = 1 << 20
WINDOWS_PER_CHUNK = 1 << 16
ANCHOR_FRACTIONS = (0.32, 0.64, 0.88, 1.0)
"""Anchor length in each round, as a fraction of the window. The last value applies to all later rounds."""

MAX_BROADCAST_ROUTES = 1_000_000

_MAX_ID = 2**63 - 1
_NO_ROUTE = -1
_DOCUMENT_KEY = ["place", "text_hash"]
# Rows with a passage still need to be searched. Rows with a null passage are spans to remove.
_PASSAGE_SCHEMA = "place bigint, text_hash bigint, start bigint, end bigint, route bigint, passage binary"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` UTF-8 bytes that also occurs earlier in the corpus.

    Earlier means a lower ``doc_id``, or a lower offset in the same text. Substrings may overlap, never
    cross documents, and are matched against the original input. Returns one row per input row: ``doc_id``,
    its ``n_bytes``, the maximal removed ``spans`` (``start``, ``end``; byte offsets, end exclusive) and the
    remaining bytes in ``kept``. A span may split a multi-byte character, so ``kept`` is binary.

    Null texts are treated as empty, and texts shorter than ``window`` are unchanged. Long texts are hashed
    in chunks. Null ids sort last. Duplicate rows count as one document and all get the same result;
    different texts with the same id are ordered by hash. Other columns are ignored, and empty input
    produces empty output.
    """
    if not 0 < 4 * window <= shard_bytes:
        raise ValueError(
            "A window needs at least one byte, and a shard room for at least four windows."
        )
    fractions = itertools.chain(
        ANCHOR_FRACTIONS, itertools.repeat(ANCHOR_FRACTIONS[-1])
    )
    anchor_lengths = (math.ceil(fraction * window) for fraction in fractions)
    docs = select_texts(docs).withColumns(
        {"place": F.coalesce("doc_id", F.lit(_MAX_ID)), "text_hash": F.xxhash64("text")}
    )

    bytes_metric = F.sum(F.length("passage"))
    passages, pending_bytes = checkpoint_with_metric(
        _find_candidate_passages(docs, window, next(anchor_lengths)), bytes_metric
    )
    span_dfs = [passages.limit(0)]
    while pending_bytes:
        shards = _assign_passage_shards(
            passages.filter("passage IS NOT NULL"),
            math.ceil(pending_bytes / shard_bytes),
            shard_bytes,
        )
        passages, pending_bytes = checkpoint_with_metric(
            _search_shards(shards, window, next(anchor_lengths)), bytes_metric
        )
        span_dfs.append(passages.filter("passage IS NULL"))

    sorted_spans = F.sort_array(F.collect_list(F.array("start", "end")))
    spans = (
        reduce(DataFrame.unionByName, span_dfs)
        .groupBy(_DOCUMENT_KEY)
        .agg(sorted_spans.alias("spans"))
    )
    docs_with_spans = docs.join(spans, _DOCUMENT_KEY, "left").select(
        "doc_id", F.col("text").cast("binary"), "spans"
    )
    return docs_with_spans.mapInArrow(
        _remove_duplicate_spans,
        "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary",
    )


def _find_candidate_passages(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """Return passages covering every window whose anchor occurs more than once."""
    docs = docs.filter(F.octet_length("text") >= window)
    expected_keys = 2 * measure_corpus(docs).bytes // (window - anchor + 2)

    def extract_anchor_keys(batch: pa.Array) -> list[np.ndarray]:
        return [
            _compute_anchor_keys(text, window, anchor)
            for text in batch.cast(pa.binary()).to_pylist()
        ]

    shared_keys = find_shared_keys(
        docs.select(F.col("place").alias("doc_id"), "text"),
        extract_anchor_keys,
        expected_keys,
        "holder",
    )
    shared_keys = (
        shared_keys.filter("length(keys) > 0")
        .withColumnRenamed("doc_id", "place")
        .dropDuplicates(_DOCUMENT_KEY)
    )
    candidates = docs.join(shared_keys, _DOCUMENT_KEY).select(
        *_DOCUMENT_KEY, F.col("text").cast("binary"), "keys", "figures"
    )
    return candidates.mapInArrow(
        partial(_route_passages, window, anchor), _PASSAGE_SCHEMA
    )


def _assign_passage_shards(
    passages: DataFrame, num_shards: int, shard_bytes: int
) -> DataFrame:
    """Add ``shard`` and ``part``. Small routes share a shard as part 0; skewed routes are salted into parts 1 to n."""
    num_parts = F.ceil(F.sum(F.length("passage")) / shard_bytes).alias("parts")
    skewed_routes = passages.groupBy("route").agg(num_parts).filter("parts > 1")
    # The shard count is an upper bound on the number of skewed routes.
    if num_shards <= MAX_BROADCAST_ROUTES:
        passages_with_parts = passages.join(F.broadcast(skewed_routes), "route", "left")
    else:
        passages_with_parts = lookup(passages, skewed_routes, "route")
    return passages_with_parts.selectExpr(
        f"if(parts IS NULL, pmod(xxhash64(route), {num_shards}), route) AS shard",
        "coalesce(pmod(xxhash64(place, text_hash, start), parts) + 1, 0) AS part",
        *_DOCUMENT_KEY,
        "start",
        "passage",
    )


def _search_shards(shards: DataFrame, window: int, next_anchor: int) -> DataFrame:
    return shards.groupBy("shard", "part").applyInArrow(
        lambda shard: _search_shard(window, next_anchor, shard), _PASSAGE_SCHEMA
    )


def _iter_overlapping_chunks(text: bytes, window: int) -> Iterator[tuple[int, bytes]]:
    """Yield bounded-size chunks with their offsets, overlapping so that each window is in exactly one chunk."""
    for start in range(0, len(text) - window + 1, WINDOWS_PER_CHUNK):
        yield start, text[start : start + WINDOWS_PER_CHUNK + window - 1]


def _substring_hashes(text: bytes, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes, doubling the number of bytes covered at each step."""
    covered = 8 if length >= 8 else 1
    words = np.ndarray(len(text) - covered + 1, f"<u{covered}", text, strides=1)
    hashes = mix64(words.astype(np.uint64))
    while covered < length:
        step = min(covered, length - covered)
        hashes = hashes[:-step] * np.uint64(1_000_003 + 2 * covered) + hashes[step:]
        covered += step
    return hashes


def _rolling_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the rolling minimum or maximum over ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reducer(values[:-step], values[step:])
        covered += step
    return values


def _hashes_to_keys(hashes: np.ndarray) -> np.ndarray:
    return mix64(hashes) >> (64 - KEY_BITS)


def _compute_anchor_keys(text: bytes, window: int, anchor: int) -> np.ndarray:
    """Return the anchor keys of a text. An anchor selected at multiple positions is listed twice."""
    width, anchor_hashes = window - anchor + 1, []
    padding = np.zeros(width - 1, np.uint64)
    for _, chunk in _iter_overlapping_chunks(text, window):
        hashes = _substring_hashes(chunk, anchor)
        min_hashes = np.concatenate(
            [padding, _rolling_extreme(np.minimum, hashes, width), padding]
        )
        anchor_hashes.append(
            hashes[hashes == _rolling_extreme(np.maximum, min_hashes, width)]
        )
    hashes = np.sort(np.concatenate(anchor_hashes))
    return _hashes_to_keys(
        np.concatenate([hashes[:2], hashes[2:][hashes[2:] != hashes[:-2]]])
    )


def _find_anchor_runs(
    text: bytes, window: int, anchor: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and offsets of runs of consecutive windows that share an anchor."""
    min_hashes = _rolling_extreme(
        np.minimum, _substring_hashes(text, anchor), window - anchor + 1
    )
    offsets = find_run_offsets(min_hashes)
    return _hashes_to_keys(min_hashes[offsets[:-1]]), offsets


def _iter_passages(
    text: bytes, start: int, window: int, routes: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple]:
    """Merge adjacent runs of windows that share a route, yielding (start, end, route, passage)."""
    route_offsets = find_run_offsets(routes)
    for route, (first, stop) in zip(
        routes[route_offsets[:-1]].tolist(),
        itertools.pairwise(offsets[route_offsets].tolist()),
    ):
        if route != _NO_ROUTE:
            end = stop + window - 1
            yield start + first, start + end, route, text[first:end]


def _route_passages(
    window: int, anchor: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], 4 * SHARD_BYTES)
    ):
        rows = []
        for doc_id, text_hash, text, key_bytes, route_bytes in zip(
            *docs.to_pydict().values()
        ):
            shared_keys = np.frombuffer(key_bytes, np.uint64)
            key_routes = np.frombuffer(route_bytes, np.uint32).astype(np.int64)
            for start, chunk in _iter_overlapping_chunks(text, window):
                anchor_keys, offsets = _find_anchor_runs(chunk, window, anchor)
                key_indices = np.searchsorted(shared_keys[:-1], anchor_keys)
                routes = np.where(
                    shared_keys[key_indices] == anchor_keys,
                    key_routes[key_indices],
                    _NO_ROUTE,
                )
                rows += [
                    (doc_id, text_hash, *fields)
                    for fields in _iter_passages(chunk, start, window, routes, offsets)
                ]
        yield _build_passage_batch(rows)


def _build_passage_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [*_DOCUMENT_KEY, "start", "end", "route"]
    columns = {
        name: pa.array([row[index] for row in rows], pa.int64())
        for index, name in enumerate(names)
    }
    return pa.record_batch(
        {**columns, "passage": pa.array([row[-1] for row in rows], pa.binary())}
    )


def _search_shard(window: int, next_anchor: int, shard: pa.Table) -> pa.Table:
    """Return spans that duplicate earlier text in the shard. For a salted route, also reroute the remaining windows."""
    is_salted = shard["part"][0].as_py() > 0
    key_columns = [*_DOCUMENT_KEY, "start"]
    shard = shard.sort_by([(name, "ascending") for name in key_columns])
    shard = shard.take(
        find_run_offsets(*(shard[name].to_numpy() for name in key_columns))[:-1]
    )
    passage_keys = list(zip(*shard.select(key_columns).to_pydict().values()))
    text, offsets = from_binary(shard["passage"], np.uint8)
    passage_indices = offsets_to_parent_indices(offsets)
    is_window_start = np.arange(len(text)) + window <= offsets[1:][passage_indices]
    is_duplicate = _find_duplicate_windows(text, is_window_start, window)

    rows = []
    for first, stop in itertools.pairwise(
        find_run_offsets(passage_indices, is_window_start, is_duplicate).tolist()
    ):
        doc_id, text_hash, start = passage_keys[passage_indices[first]]
        start += first - int(offsets[passage_indices[first]])
        length = stop - first + window - 1
        if is_duplicate[first]:
            rows.append((doc_id, text_hash, start, start + length, None, None))
        elif is_salted and is_window_start[first]:
            remaining_text = text[first : first + length].tobytes()
            rerouted = _iter_passages(
                remaining_text,
                start,
                window,
                *_find_anchor_runs(remaining_text, window, next_anchor),
            )
            rows += [(doc_id, text_hash, *fields) for fields in rerouted]
    return pa.table(_build_passage_batch(rows))


def _find_duplicate_windows(
    text: np.ndarray, is_window_start: np.ndarray, window: int
) -> np.ndarray:
    """Flag windows that duplicate an earlier one. Identical windows form a suffix array run with LCP >= ``window``."""
    suffixes = build_suffix_array(text)
    group_ids = np.cumsum(compute_permuted_lcp(text, suffixes)[suffixes] < window)
    is_valid = is_window_start[suffixes]
    is_duplicate = is_window_start.copy()
    is_duplicate[
        np.minimum.reduceat(
            suffixes[is_valid], find_run_offsets(group_ids[is_valid])[:-1]
        )
    ] = False
    return is_duplicate


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], 4 * SHARD_BYTES)
    ):
        texts = docs["text"].to_pylist()
        spans = [
            _merge_spans(raw_spans or ()) for raw_spans in docs["spans"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.array(spans, _SPANS_TYPE),
                "kept": pa.array(map(_remove_spans, texts, spans), pa.binary()),
            }
        )


def _merge_spans(spans: list[list[int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *itertools.chain.from_iterable(spans), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
