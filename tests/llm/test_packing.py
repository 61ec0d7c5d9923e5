import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollbook.llm import jobs
from rollbook.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from rollbook.llm.tokens import tokenize_and_split, resolve_tokenizer_path
from tests.llm.brute_force import count_tokens_per_sequence
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    columns,
    documents,
    with_doc_ids,
    generate_text,
)
from tests.support import assert_rows_equal


def reference_split(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece := token_ids[start : start + capacity]),
                    piece.tobytes(),
                )
            )
    return pieces


def test_best_two_fit_uses_fewer_sequences_than_greedy_packing():
    lengths = np.array([5, 4, 4, 3, 2, 2])
    assert count_tokens_per_sequence(
        list(zip(*best_two_fit(lengths, 10), lengths))
    ) == [10, 10]


@settings(max_examples=200)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_packs_all_pieces_and_leaves_no_mergeable_sequences(lengths):
    token_counts = sorted(
        count_tokens_per_sequence(
            list(zip(*best_two_fit(np.array(lengths, int), 30), lengths))
        )
    )
    assert sum(token_counts) == sum(lengths) and max(token_counts, default=0) <= 30
    assert len(token_counts) < 2 or token_counts[0] + token_counts[1] > 30


@pytest.mark.parametrize("length", [0, 11])
def test_rejects_out_of_range_piece_length(length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        best_two_fit(np.array([3, length]), 10)


def test_job_packs_all_tokens_with_near_optimal_sequence_count(spark, supplied, table):
    pieces = reference_split(
        columns(table("documents"), "doc_id", "text"), jobs.TOKENIZER, 2_048
    )
    packed_rows = jobs.packed_pieces(spark, supplied.path).collect()
    assert sorted(row[:5] for row in packed_rows) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    )
    token_counts = count_tokens_per_sequence(
        [(row.sequence_id, row.offset, row.length) for row in packed_rows]
    )
    assert max(token_counts) <= 2_048 and len(token_counts) <= 1.005 * math.ceil(
        sum(token_counts) / 2_048
    )


@pytest.mark.parametrize(
    "name, by_word", [(jobs.TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_tokenize_and_split_handles_edge_cases_and_long_texts(
    spark, monkeypatch, name, by_word
):
    monkeypatch.setattr("rollbook.llm.tokens.BATCH_BYTES", 64)
    monkeypatch.setattr("rollbook.llm.tokens.CACHED_WORDS", 12)
    tokenizer_edge_cases = [
        "it 's it's ~ a~ ~~",
        "e ́é ΟΔΟΣ Σ İ",
        "a\xa0b c\x1cd\x85",
        "x<|endoftext|> <|endoftext|>y",
    ]
    rows = with_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *tokenizer_edge_cases,
            "a " * 15,
            "a " * 16,
            generate_text(1, 30_000),
        ]
    )
    rows += [rows[3], (None, "no id")]
    pieces = tokenize_and_split(
        documents(spark, rows), resolve_tokenizer_path(name), 16, 0, by_word
    )
    assert_rows_equal(pieces, reference_split(rows, name, 16))


def test_multiple_pools_produce_distinct_sequences_and_preserve_token_ids(spark):
    rows = [(n % 150, generate_text(n % 150, n % 150 % 40)) for n in range(300)]
    pieces = tokenize_and_split(
        documents(spark, rows),
        resolve_tokenizer_path(jobs.TOKENIZER),
        64,
        0,
        by_word=True,
    )
    packed_df = pack_pieces(
        pieces.withColumn("offset", F.lit("other")),
        64,
        expected_pieces=200,
        pool_pieces=50,
    )
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert Counter(row[:5] for row in packed_rows) == Counter(
        reference_split(rows, jobs.TOKENIZER, 64)
    )
    assert (
        max(
            count_tokens_per_sequence(
                [(row.sequence_id, row.offset, row.length) for row in packed_rows]
            )
        )
        <= 64
    )
    for row in packed_rows:
        assert (
            sequences[row.sequence_id].ids[
                4 * row.offset : 4 * (row.offset + row.length)
            ]
            == row.ids
        )


def test_empty_input(spark):
    assert jobs.pack_documents(documents(spark, [])).collect() == []
