"""Find each document's hashed keys that occur more than once in the corpus.

A corpus has about as many shingles as words, and nearly all are unique. One row per shingle would
shuffle several times the size of the corpus. Instead, keys are packed into binary messages at eight
bytes per key, and only the few shared keys are shuffled back:

1. Each batch of documents pre-aggregates its key counts and sends one message to each bucket of the
   key space. A bucket receives a key at most once per batch, however often the key occurs.
2. Each bucket sums the counts and responds to each batch with its shared keys.
3. Each batch maps the responses back to its documents, using a manifest emitted in step 1 that lists
   the documents and the occurrences merged during pre-aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    offsets_to_parent_indices,
    iter_text_slices,
    find_run_offsets,
    mix64,
    to_binary,
)
from rollbook.llm.corpus import configure_arrow_batch_size
from rollbook.llm.memory import releases_memory

KEY_BITS = 56
BATCH_BYTES = 5 << 20
KEYS_PER_BUCKET = 2_000_000

# An entry packs a key's low 48 bits with a row index within its batch. The bucket implies the key's high 8 bits.
_ROW_BITS = 16
_ENTRY_KEY_BITS = 64 - _ROW_BITS
_IMPLIED_BITS = KEY_BITS - _ENTRY_KEY_BITS

_MESSAGE_SCHEMA = "bucket bigint, batch bigint, entries binary, figures binary"
_MERGED_OCCURRENCE_DTYPE = np.dtype([("key", np.uint64), ("row", np.uint16)])

KeyFunction = Callable[[pa.Array], list[np.ndarray]]
KeyStatistic = Literal["count", "holder"]


def find_shared_keys(
    docs_df: DataFrame,
    keys_of: KeyFunction,
    expected_keys: int,
    statistic: KeyStatistic,
) -> DataFrame:
    """For each row of ``docs_df`` (``doc_id``, ``text``), find its keys that occur at least twice in the corpus.

    ``keys_of`` returns an array of uniformly distributed ``KEY_BITS``-bit keys per text. ``expected_keys``
    estimates the total key count and determines the number of buckets. Returns ``doc_id``, ``text_hash``
    (to distinguish rows with the same ID), the row's ``n_keys``, its distinct shared ``keys`` (ascending
    uint64) and their statistics in ``figures`` (uint32). ``statistic`` is either ``count``, the key's number
    of occurrences, or ``holder``, a hash identifying one document that contains the key. Keys that occur
    in the same set of documents get the same holder.
    """
    configure_arrow_batch_size(docs_df.sparkSession)
    bucket_bits = max(
        _IMPLIED_BITS, math.ceil(expected_keys / KEYS_PER_BUCKET).bit_length()
    )
    # Sort so that a retried task produces the same batches.
    sorted_df = docs_df.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    sorted_df = sorted_df.sortWithinPartitions("doc_id", "text_hash")
    messages_df = sorted_df.mapInArrow(
        partial(_partition_keys, keys_of, bucket_bits), _MESSAGE_SCHEMA
    )
    responses_df = messages_df.groupBy("bucket").applyInArrow(
        lambda messages: _filter_shared_keys(messages, bucket_bits, statistic),
        _MESSAGE_SCHEMA,
    )
    return responses_df.groupBy("batch").applyInArrow(
        _attach_key_statistics,
        "doc_id bigint, text_hash bigint, n_keys bigint, keys binary, figures binary",
    )


@releases_memory
def _partition_keys(
    keys_of: KeyFunction, bucket_bits: int, arriving: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batches = (
        docs[row_slice]
        for docs in arriving
        for row_slice in iter_text_slices(docs["text"], BATCH_BYTES, 1 << _ROW_BITS)
    )
    for batch_index, docs in enumerate(batches):
        keys_per_doc = keys_of(docs["text"])
        sizes = np.array([len(keys) for keys in keys_per_doc], np.int64)
        keys, entries = _sorted_entries(
            np.concatenate(keys_per_doc),
            offsets_to_parent_indices(lengths_to_offsets(sizes)),
        )
        doc_metadata = _serialize(
            docs.drop_columns("text").append_column("n_keys", pa.array(sizes))
        )
        batch_id = (
            xxhash.xxh3_64_intdigest(
                doc_metadata, seed=TaskContext.get().partitionId() << 32 | batch_index
            )
            >> 1
        )

        run_offsets = find_run_offsets(keys)
        run_starts = run_offsets[:-1]
        bucket_ids = (keys[run_starts] >> (KEY_BITS - bucket_bits)).astype(np.int64)
        offsets = find_run_offsets(bucket_ids)
        counts = np.diff(run_offsets).astype(np.uint32)
        yield _build_message_batch(
            bucket_ids[offsets[:-1]],
            batch_id,
            to_binary(entries[run_starts], offsets),
            to_binary(counts, offsets),
        )

        merged = np.empty(len(keys) - len(run_starts), _MERGED_OCCURRENCE_DTYPE)
        merged["key"], merged["row"] = np.delete(keys, run_starts), np.delete(
            entries, run_starts
        ).astype(np.uint16)
        yield _build_message_batch(
            [-1 - batch_id % (1 << bucket_bits)],
            batch_id,
            pa.array([merged.tobytes()]),
            pa.array([doc_metadata]),
        )


def _sorted_entries(
    keys: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and their packed entries, sorted by key and then by row index."""
    prefixes = (keys >> _ENTRY_KEY_BITS).astype(np.uint8)
    order = np.argsort(prefixes, kind="stable")
    prefixes = prefixes[order]
    entries = (keys << _ROW_BITS | row_indices.astype(np.uint64))[order]
    for prefix_group in np.split(entries, find_run_offsets(prefixes)[1:-1]):
        prefix_group.sort()
    return _decode_keys(prefixes, entries), entries


def _decode_keys(prefixes: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return prefixes.astype(np.uint64) << _ENTRY_KEY_BITS | entries >> _ROW_BITS


def _build_message_batch(
    bucket_ids, batch_ids, entries: pa.Array, stats: pa.Array
) -> pa.RecordBatch:
    bucket_ids, batch_ids = (
        np.full(len(entries), ids, np.int64) for ids in (bucket_ids, batch_ids)
    )
    return pa.record_batch(
        {"bucket": bucket_ids, "batch": batch_ids, "entries": entries, "figures": stats}
    )


def _serialize(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


def _filter_shared_keys(
    parcels: pa.Table, bucket_bits: int, statistic: KeyStatistic
) -> pa.Table:
    """Keep each message's shared keys. In responses, ``bucket`` holds the keys' high bits. Manifests pass through."""
    bucket_id = parcels["bucket"][0].as_py()
    batch_ids = parcels["batch"].to_numpy()
    if bucket_id < 0:
        return parcels
    entries, offsets = from_binary(parcels["entries"], np.uint64)
    counts, _ = from_binary(parcels["figures"], np.uint32)
    order = np.argsort(entries)
    run_offsets = find_run_offsets(entries[order] >> _ROW_BITS)
    totals = np.add.reduceat(counts[order], run_offsets[:-1], dtype=np.int64)
    if statistic == "count":
        stats = np.minimum(totals, np.iinfo(np.uint32).max)
    else:
        doc_hashes = mix64(
            np.repeat(batch_ids.astype(np.uint64), np.diff(offsets))
            ^ entries.astype(np.uint16)
        )
        stats = np.minimum.reduceat(doc_hashes[order], run_offsets[:-1])

    key_indices = np.empty(len(entries), np.int64)
    key_indices[order] = offsets_to_parent_indices(run_offsets)
    is_shared = totals[key_indices] > 1
    shared_offsets = lengths_to_offsets(is_shared)[offsets]
    payloads = to_binary(entries[is_shared], shared_offsets), to_binary(
        stats[key_indices[is_shared]].astype(np.uint32), shared_offsets
    )
    return pa.table(
        _build_message_batch(
            bucket_id >> (bucket_bits - _IMPLIED_BITS), batch_ids, *payloads
        )
    ).filter(np.diff(shared_offsets) > 0)


def _attach_key_statistics(parcels: pa.Table) -> pa.Table:
    manifest = parcels.filter(pc.field("bucket") < 0)
    responses = parcels.filter(pc.field("bucket") >= 0)
    if len(manifest) != 1:
        raise RuntimeError("The documents changed while their keys were being counted.")
    docs = pa.ipc.open_stream(manifest["figures"][0].as_py()).read_all()
    merged = np.frombuffer(manifest["entries"][0].as_py(), _MERGED_OCCURRENCE_DTYPE)

    entries, offsets = from_binary(responses["entries"], np.uint64)
    stats, _ = from_binary(responses["figures"], np.uint32)
    keys = _decode_keys(
        np.repeat(responses["bucket"].to_numpy(), np.diff(offsets)), entries
    )
    order = np.argsort(keys)
    keys = keys[order]
    stats = stats[order]
    row_indices = entries[order].astype(np.uint16)

    row_indices = np.concatenate([row_indices, merged["row"]]).astype(np.int64)
    key_indices = np.concatenate(
        [np.arange(len(keys)), np.searchsorted(keys, merged["key"])]
    )
    row_key_pairs = np.sort(row_indices << 32 | key_indices)
    row_indices, key_indices = np.divmod(
        row_key_pairs[find_run_offsets(row_key_pairs)[:-1]], 1 << 32
    )
    offsets = np.searchsorted(row_indices, np.arange(len(docs) + 1))
    docs = docs.append_column("keys", to_binary(keys[key_indices], offsets))
    return docs.append_column("figures", to_binary(stats[key_indices], offsets))
