import hashlib
import re
from collections import defaultdict

import pytest

from rollbook.llm import jobs, jobs_sql
from rollbook.llm.exact_dedup import find_exact_duplicates
from tests.llm.brute_force import words
from tests.llm.samples import EDGE_CASE_TEXTS, documents, with_doc_ids, generate_text
from tests.support import assert_rows_equal, physical_plan, collect_tuples


def assert_grouped_by_text(result, rows):
    groups, expected = defaultdict(list), []
    for doc_id, text in rows:
        groups["".join(words(text))].append((-len(text or ""), doc_id is None, doc_id))
    for text, members in groups.items():
        ids, digest = [doc_id for *_, doc_id in sorted(members)], hashlib.sha256(
            text.encode()
        ).hexdigest()
        expected += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    result = result.toArrow()
    assert_rows_equal(result.drop_columns("identity"), expected)
    identities = set(collect_tuples(result.select(["identity", "text_sha256"])))
    assert len(identities) == len(dict(identities)) == len(groups)


def test_job_matches_reference_sql(spark, supplied, corpus_sql):
    result = jobs.exact_duplicate_groups(spark, supplied.path)
    expected = corpus_sql(jobs_sql.EXACT_DUPLICATE_GROUPS)
    assert result.columns == expected.column_names
    assert not re.search("Python|Pandas|Arrow", physical_plan(result))
    assert physical_plan(result).count("Exchange") == 1
    assert_rows_equal(result, collect_tuples(expected))


@pytest.mark.parametrize("block_chars", [2, 1_024])
def test_handles_edge_cases_and_texts_with_identical_block_sets(spark, block_chars):
    similar_texts = [
        "abcd",
        "cdab",
        "ab cd",
        "a b\nc d",
        "abcdab",
        "ababcd",
        "abab",
        "ab",
        "abcda",
        "abc",
        "a b",
        "a\x85b",
    ]
    rows = with_doc_ids([*EDGE_CASE_TEXTS, *similar_texts, "x" * 699, "x" * 699 + "y"])
    rows += [
        rows[3],
        rows[3],
        (None, "one"),
        (None, "only here"),
        (rows[4][0], "another text"),
    ]
    assert_grouped_by_text(
        find_exact_duplicates(documents(spark, rows), block_chars=block_chars), rows
    )


def test_compares_long_texts_without_truncation(spark):
    long_text = generate_text(1, 200_000)
    rows = with_doc_ids(
        [
            long_text,
            long_text + " ",
            long_text + ".",
            long_text[:600_000] + "#" + long_text[600_001:],
            "a😀" * 5_000,
        ]
    )
    assert_grouped_by_text(find_exact_duplicates(documents(spark, rows)), rows)


def test_splits_hot_keys_and_recombines_with_broadcast_join(spark):
    rows = with_doc_ids(
        [
            ("hot" + " " * (n % 7) + "text", None, generate_text(n, 5))[n % 3]
            for n in range(600)
        ]
    )
    result = find_exact_duplicates(documents(spark, rows))
    assert "BroadcastHashJoin" in physical_plan(result)
    assert_grouped_by_text(result, rows)


def test_empty_input(spark):
    assert_rows_equal(find_exact_duplicates(documents(spark, [])), [])
