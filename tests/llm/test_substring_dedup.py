import hashlib
import os

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from rollbook.llm import jobs
from rollbook.llm.substring_dedup import remove_duplicate_substrings
from rollbook.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm.brute_force import without_repeats
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    columns,
    documents,
    apply_random_edits,
    with_doc_ids,
    generate_text,
)
from tests.support import assert_rows_equal


@settings(max_examples=150)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abaab", b"a" * 60]), max_size=80
    ).map(b"".join)
)
@example(generate_text(0, 400).encode() * 3)
def test_suffix_array_and_lcp_match_naive_sort(data):
    text = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    expected_lcp = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip([len(data), *suffix_array], suffix_array)
    ]
    assert (
        compute_permuted_lcp(text, suffix_array)[suffix_array].tolist() == expected_lcp
    )


def assert_removes_duplicate_substrings(spark, rows, window=100, **options):
    expected = without_repeats(rows, window)
    result = remove_duplicate_substrings(
        documents(spark, rows), window, **options
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        assert (row.n_bytes, [tuple(span) for span in row.spans], row.kept) == expected[
            row.doc_id
        ]


def test_job_matches_brute_force(spark, supplied, table):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, (n_bytes, spans, deduped) in without_repeats(
            columns(table("documents"), "doc_id", "text")
        ).items()
    ]
    assert sum(row[3] for row in expected) > 100
    assert_rows_equal(jobs.repeated_passages(spark, supplied.path), expected)


def test_handles_edge_cases_boundaries_and_long_texts(spark):
    passage = hashlib.sha512(b"passage").hexdigest()[:100]
    long_text = generate_text(1, 40_000)
    boundary_cases = [
        passage,
        passage[:99],
        passage[:50],
        passage[50:],
        f"<{passage}>",
        passage * 2,
        "😀" * 26,
        "y" * 101,
    ]
    rows = with_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *boundary_cases,
            long_text,
            apply_random_edits(long_text, 1, 30),
            generate_text(2, 50) * 3,
        ]
    )
    assert_removes_duplicate_substrings(
        spark, [*rows, rows[-1], rows[-2], (None, long_text[500:900] + "!")]
    )


def test_skewed_shards_are_split_without_missing_duplicates(spark):
    shared_line = "0123456789-line"
    base_text = generate_text(3, 40)
    texts = [
        (
            base_text,
            apply_random_edits(base_text, n, 2),
            generate_text(n, 6) + shared_line + generate_text(-n, 6),
        )[n % 3]
        for n in range(240)
    ]
    assert_removes_duplicate_substrings(
        spark, with_doc_ids(texts), window=20, shard_bytes=1_500
    )


def test_empty_input(spark):
    assert_removes_duplicate_substrings(spark, [])
