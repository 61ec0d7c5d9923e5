import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import jobs, set_skipping
from rollbook.llm.arrays import lengths_to_offsets
from rollbook.llm.jaccard_join import _join_tile, jaccard_join
from rollbook.llm.set_skipping import Tile, find_similar_sets
from tests.llm.brute_force import cluster_by_jaccard
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    columns,
    documents,
    apply_random_edits,
    with_doc_ids,
    generate_text,
)
from tests.support import assert_rows_equal


def pairs_in_tile(sets, threshold):
    sizes = np.array([len(token_set) for token_set in sets])
    tokens = np.array(
        [token for token_set in sets for token in sorted(token_set)], np.uint64
    )
    tile = Tile(
        sizes,
        tokens,
        lengths_to_offsets(sizes),
        np.ones(len(tokens), bool),
        np.zeros(len(sets), int),
    )
    return {
        (probe, int(match))
        for probe, matches in find_similar_sets(tile, threshold)
        for match in matches
    }


@settings(max_examples=150)
@given(
    st.lists(st.sets(st.integers(0, 19), max_size=7), min_size=1, max_size=30),
    st.integers(1, 10),
)
def test_set_skipping_finds_all_similar_pairs(differences, threshold_tenths):
    sets = sorted((set(range(12)) ^ difference for difference in differences), key=len)
    threshold = Fraction(threshold_tenths, 10)
    pairs = {(a, b) for a in range(len(sets)) for b in range(a)}
    expected = {
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    }
    assert pairs_in_tile(sets, threshold) == expected


def test_reuses_overlap_counts_across_similar_sets(monkeypatch):
    lookup_counts = []
    original_count = set_skipping._MembershipBitmap.count

    def count_spy(self, tokens, sets):
        lookup_counts.append(len(tokens) * len(sets))
        return original_count(self, tokens, sets)

    monkeypatch.setattr(set_skipping._MembershipBitmap, "count", count_spy)
    pairs = pairs_in_tile(
        [set(range(200)) - {missing} for missing in range(100)], Fraction(3, 4)
    )
    assert len(pairs) == 100 * 99 // 2
    assert sum(lookup_counts) < len(pairs) * 199 / 10


def test_job_matches_brute_force(spark, supplied, table):
    expected = cluster_by_jaccard(columns(table("documents"), "doc_id", "text"))
    assert sum(degree > 0 for *_, degree in expected) > 100
    assert_rows_equal(
        jobs.near_duplicate_documents(spark, supplied.path, count_links=True), expected
    )
    assert_rows_equal(
        jobs.near_duplicate_documents(spark, supplied.path),
        [row[:-1] for row in expected],
    )


def test_handles_edge_cases_threshold_boundary_and_long_texts(spark):
    long_text = generate_text(1, 60_000)
    boundary_texts = [
        "a b c d e f g",
        "A B\tC d e f g h",
        "a b c d e f",
        "a b c d",
        "a  b c d\n",
        "a b c",
    ]
    rows = with_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *boundary_texts,
            long_text,
            apply_random_edits(long_text, 1, 500),
            long_text[: len(long_text) // 2],
        ]
    )
    rows += [rows[-1], (None, "one"), (None, "alone"), (rows[3][0], "x" * 700)]
    assert_rows_equal(jaccard_join(documents(spark, rows)), cluster_by_jaccard(rows))


@pytest.mark.parametrize("count_links", [True, False])
def test_tiles_skewed_groups_without_missing_or_duplicate_edges(spark, count_links):
    base_text = generate_text(2, 120)
    boilerplate = generate_text(3, 40)
    rng = random.Random(1)
    texts = [
        apply_random_edits(base_text, n, rng.randint(0, 4)) for n in range(150)
    ] + [base_text] * 100
    texts += [
        f"{boilerplate} {generate_text(n, rng.randint(0, 14))}" for n in range(80)
    ]
    chain_words = generate_text(4, 400).split(" ")
    rows = with_doc_ids(
        [
            *texts,
            *(" ".join(chain_words[start : start + 80]) for start in range(0, 320, 8)),
        ]
    )
    result = jaccard_join(
        documents(spark, rows), count_links=count_links, sets_per_part=12
    )
    assert_rows_equal(
        result, [row if count_links else row[:-1] for row in cluster_by_jaccard(rows)]
    )


@pytest.mark.parametrize(("own_words", "count_links"), [(8, True), (1, False)])
def test_tile_count_scales_linearly_for_boilerplate_and_near_duplicates(
    spark, monkeypatch, own_words, count_links
):
    tile_count = spark.sparkContext.accumulator(0)
    original_join_tile = _join_tile
    monkeypatch.setattr(
        "rollbook.llm.jaccard_join._join_tile",
        lambda *args: tile_count.add(1) or original_join_tile(*args),
    )
    base_text = generate_text(5, 40)
    rows = with_doc_ids(
        [
            base_text,
            *(
                base_text + "".join(f" {n}.{word}" for word in range(own_words))
                for n in range(199)
            ),
        ]
    )
    result = jaccard_join(
        documents(spark, rows), count_links=count_links, sets_per_part=10
    )
    assert_rows_equal(
        result, [row if count_links else row[:-1] for row in cluster_by_jaccard(rows)]
    )
    assert 20 <= tile_count.value <= 40


def test_custom_threshold_and_shingle_size(spark):
    rng = random.Random(2)
    rows = with_doc_ids(
        " ".join(rng.choices("abcd", k=rng.randint(1, 14))) for _ in range(150)
    )
    assert_rows_equal(
        jaccard_join(documents(spark, rows), 0.6, 2),
        cluster_by_jaccard(rows, Fraction(3, 5), 2),
    )


def test_empty_input(spark):
    assert_rows_equal(jaccard_join(documents(spark, [])), [])
