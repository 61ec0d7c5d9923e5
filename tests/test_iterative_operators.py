"""Tests for iterative and range-partitioned operators, forcing the code paths used for large inputs."""

import random
from collections import defaultdict
from itertools import groupby
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from rollbook.operators import turns
from rollbook.operators.bursts import merge_spans
from rollbook.operators.components import connected_components
from rollbook.operators.history import build_version_history
from rollbook.operators.spread import DataDistribution
from rollbook.operators.turns import find_rejected_turns
from rollbook.plans.identity import contact_identity_groups
from rollbook.plans.imports import restore_users_any_conflict
from rollbook.plans.registry import strict_user_load
from tests import row_by_row
from tests.support import assert_rows_equal, make_df, collect_tuples

DAY_MICROS = 86_400_000_000


@pytest.fixture(scope="module")
def spark(spark):
    """Return a session that mimics large-input plans: no partition coalescing, and broadcast joins only via AQE."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "10m")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def random_claims():
    rng = random.Random(1)
    keys = [*map(str, range(120)), *["hot"] * 60]
    return [
        (turn, key)
        for turn in range(-50, 150)
        for key in set(rng.sample(keys, rng.randint(1, 3)))
    ]


def chained_claims():
    """Build claims where each turn shares a key with the next, so each outcome depends on all earlier turns."""
    return [(turn, str(turn + offset)) for turn in range(60) for offset in (0, 1)]


@pytest.mark.parametrize(
    "claims", [random_claims(), chained_claims(), []], ids=["random", "chain", "none"]
)
def test_rejected_turns_match_sequential_reference(spark, claims):
    rejected_df = find_rejected_turns(
        make_df(spark, claims, "turn bigint, key string"),
        len(claims),
        claims_per_task=40,
    )
    assert_rows_equal(
        rejected_df, [(turn,) for turn in row_by_row.losing_turns(claims)]
    )


def test_interleaved_chains_resolve_in_one_pass(spark):
    links = [(chain, link) for link in range(20) for chain in range(30)]
    claims = [
        (turn, f"{chain}:{link + offset}")
        for turn, (chain, link) in enumerate(links)
        for offset in (0, 1)
    ]
    with patch.object(turns, "_with_rivals", wraps=turns._with_rivals) as pass_spy:
        rejected_df = find_rejected_turns(
            make_df(spark, claims, "turn bigint, key string"),
            len(claims),
            claims_per_task=40,
        )
    assert_rows_equal(
        rejected_df, [(turn,) for turn in row_by_row.losing_turns(claims)]
    )
    assert pass_spy.call_count == 1


def test_rows_written_scale_linearly_with_chain_length(spark, tmp_path, monkeypatch):
    def count_rows_written(chain_length):
        monkeypatch.setattr(
            turns, "new_folder", lambda *_: str(tmp_path / str(chain_length))
        )
        claims = [
            (turn, str(turn + offset))
            for turn in range(chain_length)
            for offset in (0, 1)
        ]
        with patch.object(
            turns, "rewrite_counting", wraps=turns.rewrite_counting
        ) as rewrite_spy:
            rejected_df = find_rejected_turns(
                make_df(spark, claims, "turn bigint, key string"),
                len(claims),
                claims_per_task=100,
            )
        assert_rows_equal(rejected_df, [(turn,) for turn in range(1, chain_length, 2)])
        assert rewrite_spy.call_count == 1
        return sum(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / str(chain_length)).rglob("part-*")
        )

    assert count_rows_written(200) == pytest.approx(
        2 * count_rows_written(100), rel=0.05
    )


def test_sequential_resolution_propagates_keys_across_ranges_and_isolates_oversized_turn(
    spark,
):
    claims = (
        random_claims()[::3]
        + [(20, f"own {key}") for key in range(250)]
        + [(149, "own 7"), (-60, "hot")]
    )
    claims_df = make_df(spark, claims, "turn bigint, key string")
    assert {20, 21} <= set(turns._compute_range_starts(claims_df, 8))
    rejected_df = turns._resolve_ranges_sequentially(
        claims_df, 8, DataDistribution.of(claims_df, keys=["turn", "key"])
    )
    assert_rows_equal(
        rejected_df, [(turn,) for turn in row_by_row.losing_turns(claims)]
    )


@pytest.mark.parametrize(
    ("job", "brute_force"),
    [
        (strict_user_load, row_by_row.strict_verdicts),
        (restore_users_any_conflict, row_by_row.restore_outcomes),
        (contact_identity_groups, row_by_row.identity_groups),
    ],
)
def test_jobs_match_reference_without_single_group_fallback(
    spark, awkward, monkeypatch, job, brute_force
):
    monkeypatch.setattr("rollbook.operators.spread.REMAINDER_SHARE", 0)
    assert_rows_equal(job(spark, awkward.path), brute_force(awkward))


def test_graph_contraction_preserves_connected_components(spark):
    rng = random.Random(2)
    path_edges = [(node, node + 1) for node in range(150)]
    star_edges = [(1_000, node) for node in range(1_001, 1_150)]
    random_edges = [
        (rng.randrange(2_000, 2_300), rng.randrange(2_000, 2_300)) for _ in range(150)
    ]
    edges = [
        (a, b)
        for a, b in path_edges + star_edges + random_edges + path_edges[:5]
        if a != b
    ]

    nodes_by_component = defaultdict(set)
    for node, component in collect_tuples(
        connected_components(make_df(spark, edges, "a bigint, b bigint"), remainder=40)
    ):
        nodes_by_component[component].add(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, row_by_row.find_connected_components(edges))
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("change_rate", [0.0, 0.03, 0.6])
def test_hot_key_history_is_merged_across_ranges(spark, change_rate):
    rng = random.Random(3)
    age = None
    entries = [("hot", None, None), ("stored only", None, 1)]
    for ord_ in range(300):
        age = rng.choice([None, 1, 2]) if rng.random() < change_rate else age
        entries.append((rng.choice(["hot", "hot", str(rng.randrange(40))]), ord_, age))

    expected = []
    for key in {key for key, _, _ in entries}:
        key_entries = [entry for entry in entries if entry[0] == key]
        versions = [
            list(version)
            for _, version in groupby(key_entries, key=lambda entry: entry[2])
        ]
        ends = [*(version[0][1] for version in versions[1:]), None]
        for version_number, (version, end) in enumerate(zip(versions, ends), 1):
            _, start, age = version[0]
            expected.append(
                (
                    key,
                    version_number,
                    age,
                    start,
                    end,
                    sum(ord_ is not None for _, ord_, _ in version),
                )
            )

    df = make_df(spark, entries + entries[2:50], "key string, ord bigint, age int")
    distribution = DataDistribution.of(df, ["ord"], ["key"])
    assert distribution.hot["key"] and distribution.ranges > 20
    assert_rows_equal(build_version_history(df, "key", ["age"], distribution), expected)


@pytest.mark.parametrize("gap", [0, 60, DAY_MICROS // 4])
def test_spans_are_merged_across_day_boundaries(spark, gap):
    rng = random.Random(4)
    spans = [
        ("long", -DAY_MICROS, 2 * DAY_MICROS, 9),
        ("long", 2 * DAY_MICROS + gap, 2 * DAY_MICROS + gap, 1),
        ("long", 5, 5, 1),
    ]
    for _ in range(150):
        start = rng.randrange(-3, 9) * DAY_MICROS + rng.choice(
            [rng.randrange(-10, 10) * 30, rng.randrange(DAY_MICROS)]
        )
        spans.append(
            (
                rng.choice("abc"),
                start,
                start + rng.choice([0, 0, 30]),
                rng.randint(1, 3),
            )
        )

    expected = []
    for key, start, end, runs in sorted(spans):
        if expected and expected[-1][0] == key and start <= expected[-1][2] + gap:
            _, start, prev_end, prev_runs = expected.pop()
            end, runs = max(end, prev_end), runs + prev_runs
        expected.append((key, start, end, runs))

    df = make_df(spark, spans, "host string, first bigint, last bigint, runs bigint")
    assert_rows_equal(merge_spans(df, "host", gap), expected)
