"""Feature hashing for text: word unigrams, word bigrams and character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.arrays import (
    lengths_to_offsets,
    hash_strings,
    offsets_to_parent_indices,
    ranges,
    mix64,
    split_words,
)

BUCKET_BITS = 17
NUM_BUCKETS = 1 << BUCKET_BITS
NGRAM_LENGTHS = range(2, 5)

_WORDS_PER_BLOCK = 4_096
_START_OF_TEXT = 1
_REPEATED_WORD = 0
"""Bucket shared by all bigrams of two identical words, so repetition is one feature regardless of the word."""


@dataclass(frozen=True)
class Features:
    """Hashed features for a batch of texts. Subword features are stored once per distinct word."""

    words: np.ndarray
    """Index into the batch vocabulary for each word of each text."""
    pairs: np.ndarray
    """Bucket of the bigram ending at each word of each text."""
    text_bounds: np.ndarray
    subwords: np.ndarray
    """Unigram bucket and character n-gram buckets for each distinct word."""
    subword_bounds: np.ndarray

    @classmethod
    def of(cls, batch: pa.Array) -> Features:
        words, text_offsets = split_words(batch)
        words = words.dictionary_encode()
        word_ids = words.indices.to_numpy()
        hashes = hash_strings(words.dictionary)
        current = hashes[word_ids]
        previous = np.insert(current, 0, _START_OF_TEXT)
        previous[text_offsets] = _START_OF_TEXT
        previous = previous[:-1]
        bigrams = np.where(
            previous == current,
            _REPEATED_WORD,
            _hashes_to_buckets(mix64(previous) + current),
        )
        return cls(
            word_ids,
            bigrams,
            text_offsets,
            *_extract_subword_features(words.dictionary, hashes),
        )

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average the per-bucket ``values`` over each text's features. Texts with no features get 0."""
        word_sums = np.empty(len(self.subword_bounds) - 1)
        for block in _iter_word_blocks(len(word_sums)):
            offsets = self.subword_bounds[block.start : block.stop + 1]
            word_sums[block] = np.bincount(
                offsets_to_parent_indices(offsets),
                values[self.subwords[offsets[0] : offsets[-1]]],
            )
        text_indices = offsets_to_parent_indices(self.text_bounds)
        num_texts = len(self.text_bounds) - 1
        sums = np.bincount(
            text_indices, word_sums[self.words] + values[self.pairs], num_texts
        )
        return sums / np.maximum(
            np.bincount(
                text_indices, np.diff(self.subword_bounds)[self.words] + 1, num_texts
            ),
            1,
        )

    def bag(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct feature buckets of one text and their relative frequencies."""
        word_slice = slice(*self.text_bounds[text_index : text_index + 2])
        word_ids, counts = np.unique(self.words[word_slice], return_counts=True)
        starts = self.subword_bounds[word_ids]
        stops = self.subword_bounds[word_ids + 1]
        features = np.concatenate(
            [self.subwords[ranges(starts, stops - starts)], self.pairs[word_slice]]
        )
        weights = np.concatenate(
            [np.repeat(counts, stops - starts), np.ones(counts.sum())]
        )
        buckets, bucket_indices = np.unique(features, return_inverse=True)
        return buckets, (
            np.bincount(bucket_indices, weights) / max(weights.sum(), 1)
        ).astype(np.float32)


def _hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (mix64(hashes) >> (64 - BUCKET_BITS)).astype(np.int32)


def _iter_word_blocks(num_words: int) -> Iterator[slice]:
    """Split words into blocks to limit memory use, since n-gram processing takes about 80 bytes per character."""
    return (
        slice(start, min(start + _WORDS_PER_BLOCK, num_words))
        for start in range(0, num_words, _WORDS_PER_BLOCK)
    )


def _extract_subword_features(
    words: pa.Array, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened unigram and character n-gram buckets, with per-word offsets."""
    padded_lengths = pc.utf8_length(words).to_numpy().astype(np.int64) + 2
    offsets = lengths_to_offsets(
        1 + sum(np.maximum(padded_lengths - length + 1, 0) for length in NGRAM_LENGTHS)
    )
    buckets = np.empty(offsets[-1], np.int32)
    for block in _iter_word_blocks(len(words)):
        buckets[offsets[block.start] : offsets[block.stop]] = _subword_buckets(
            words[block], hashes[block]
        )
    return buckets, offsets


def _subword_buckets(words: pa.Array, hashes: np.ndarray) -> np.ndarray:
    """Compute unigram and character n-gram buckets, padding each word with spaces to mark its boundaries."""
    padded = "".join(map(" {} ".format, words.to_pylist()))
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
    offsets = np.append(np.flatnonzero(code_points == ord(" "))[::2], len(code_points))
    remaining_chars = offsets[1:][offsets_to_parent_indices(offsets)] - np.arange(
        len(code_points)
    )

    buckets = np.full((len(code_points), 1 + len(NGRAM_LENGTHS)), -1, np.int32)
    buckets[offsets[:-1], 0] = _hashes_to_buckets(hashes)
    ngram_hashes = np.zeros(len(code_points), np.uint64)
    for length in range(1, NGRAM_LENGTHS.stop):
        ngram_hashes = mix64(ngram_hashes) + np.roll(code_points, 1 - length)
        if length in NGRAM_LENGTHS:
            buckets[:, 1 + NGRAM_LENGTHS.index(length)] = np.where(
                remaining_chars >= length, _hashes_to_buckets(ngram_hashes), -1
            )
    return buckets[buckets >= 0]
