"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from rollbook.llm.arrays import (
    lengths_to_offsets,
    from_lists,
    offsets_to_parent_indices,
    iter_text_slices,
    split_words,
    to_binary,
)
from rollbook.llm.corpus import configure_arrow_batch_size, select_texts
from rollbook.llm.memory import releases_memory

BATCH_BYTES = 5 << 20
TASK_BYTES = 256 << 20
CACHED_WORDS = 1_000_000

_WORDS_PER_CALL = 256
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the result into pieces of at most ``max_length`` tokens.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` and ``length`` in the document's tokens, and
    its ``ids`` as little-endian uint32. A null or empty text produces one piece containing only ``eos_id``. Rows are
    encoded independently, so duplicate rows and null ids pass through. Other columns are ignored.

    ``tokenizer_path`` is a ``tokenizers`` JSON file; executors do not need access to it. Set ``by_word``
    if the tokenizer drops whitespace and encodes each word independently of its context. Each task then
    caches token ids by word, which gives the same result several times faster.
    """
    if max_length < 1:
        raise ValueError("A piece needs room for at least one token.")
    configure_arrow_batch_size(docs.sparkSession)
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    @releases_memory
    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_json.value)
        encode = (
            _WordCache(tokenizer).encode
            if by_word
            else lambda batch: from_lists(_encode_strings(tokenizer, batch))
        )
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"], BATCH_BYTES)
        ):
            token_ids, offsets = encode(rows["text"])
            yield _split_into_pieces(
                rows["doc_id"],
                np.insert(token_ids, offsets[1:], eos_id),
                np.diff(offsets) + 1,
                max_length,
            )

    return select_texts(docs).mapInArrow(
        tokenize_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def coalesce_for_tokenization(docs: DataFrame, text_bytes: int) -> DataFrame:
    """Coalesce small partitions to improve the hit rate of the per-task word cache."""
    return docs.coalesce(
        max(
            docs.sparkSession.sparkContext.defaultParallelism,
            math.ceil(text_bytes / TASK_BYTES),
        )
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_offsets = lengths_to_offsets(-(-doc_lengths // max_length))
    doc_indices = offsets_to_parent_indices(piece_offsets)
    piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * max_length, max_length
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": piece_lengths,
            "ids": to_binary(
                token_ids.astype("<u4", copy=False), lengths_to_offsets(piece_lengths)
            ),
        }
    )


def _encode_strings(tokenizer: Tokenizer, strings: pa.Array) -> pa.Array:
    return pa.array(
        [_encode(tokenizer, string) for string in strings.to_pylist()], _TOKEN_IDS_TYPE
    )


def _encode(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32
    )


class _WordCache:
    """Token id cache for a task's first ``CACHED_WORDS`` distinct words, which cover the frequent ones."""

    _SEPARATOR = "~"

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.separator_ids = _encode(tokenizer, self._SEPARATOR)
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], _TOKEN_IDS_TYPE)

    @releases_memory
    def encode(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts, with per-text offsets."""
        words, word_offsets = split_words(batch)
        words = words.cast(pa.string()).dictionary_encode()
        token_ids, token_offsets = from_lists(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return token_ids, token_offsets[word_offsets]

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        # Look up the cached words in the batch, so the hash table is built on the smaller side.
        batch_indices = pc.index_in(self.words, value_set=distinct_words)
        hit_indices = batch_indices.drop_null().to_numpy()
        cached_ids = self.ids.filter(batch_indices.is_valid())
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        new_words = distinct_words.take(miss_indices)
        word_batches = (
            new_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        token_ids = pa.concat_arrays(
            [cached_ids, *map(self._encode_words, word_batches)]
        )
        if remaining_capacity := CACHED_WORDS - len(self.words):
            self.words = pa.concat_arrays([self.words, new_words[:remaining_capacity]])
            self.ids = pa.concat_arrays(
                [self.ids, token_ids[len(hit_indices) :][:remaining_capacity]]
            )
        return token_ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in one call with a separator after each, or individually if the separator's id is ambiguous."""
        token_ids = _encode(
            self.tokenizer, f" {self._SEPARATOR} ".join([*words.to_pylist(), ""])
        )
        word_ends = (
            np.flatnonzero(token_ids == self.separator_ids[0])
            if len(self.separator_ids) == 1
            else ()
        )
        if len(word_ends) != len(words):
            return _encode_strings(self.tokenizer, words)
        return pa.ListArray.from_arrays(
            np.insert(word_ends - np.arange(len(word_ends)), 0, 0),
            np.delete(token_ids, word_ends),
        )
