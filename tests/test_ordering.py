"""Compare row numbering and other globally ordered operations against plain Python."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rollbook.operators.ordering import (
    chunk_rows,
    first_per_key,
    top_k_by_key,
    number_accepted,
    number_arrivals,
    number_feed,
    number_rows,
    with_preceding_max,
    with_trailing_values,
)
from rollbook.operators.spread import RANGE, DataDistribution
from tests.support import assert_rows_equal, make_df, physical_plan, collect_tuples

pytestmark = pytest.mark.usefixtures("small_tasks")

ORD_STRATEGY = st.one_of(st.integers(-50, 50), st.integers(-(2**63), 2**63 - 1))


def make_ord_df(spark, ords):
    return make_df(spark, [(ord_,) for ord_ in ords], "ord bigint")


@given(ords=st.lists(ORD_STRATEGY, unique=True, min_size=30, max_size=120))
@example(ords=[])
@example(ords=[2**63 - 1, -(2**63)])
def test_row_numbers_follow_sort_order(spark, ords):
    numbered = number_rows(make_ord_df(spark, ords), "ord")
    assert numbered.count == len(ords)
    assert collect_tuples(numbered.rows) == [
        (ord_, position) for position, ord_ in enumerate(sorted(ords), 1)
    ]


@pytest.mark.parametrize("number", [number_arrivals, number_feed])
@given(ords=st.lists(ORD_STRATEGY, min_size=30, max_size=120))
@example(ords=[])
@example(ords=[7] * 100 + list(range(-70, 70)))
def test_numbering_deduplicates_by_ord(spark, number, ords):
    df = make_ord_df(spark, ords)
    numbered = number(df, DataDistribution.of(df, ["ord"]))
    assert numbered.count == len(set(ords))
    assert_rows_equal(
        numbered.rows,
        [(ord_, position) for position, ord_ in enumerate(sorted(set(ords)), 1)],
    )


@given(ords=st.lists(ORD_STRATEGY, unique=True, min_size=30, max_size=120))
@example(ords=[])
def test_numbers_unique_feed_with_deduplication_disabled(spark, ords):
    df = make_ord_df(spark, ords)
    numbered = number_feed(df, DataDistribution.of(df, ["ord"]), may_repeat=False)
    assert numbered.count == len(ords)
    assert_rows_equal(
        numbered.rows,
        [(ord_, position) for position, ord_ in enumerate(sorted(ords), 1)],
    )


def test_rejected_rows_do_not_consume_row_numbers(spark):
    df = make_ord_df(spark, [*range(90), *range(0, 90, 2)])
    numbered, rejected_df = number_accepted(
        df, DataDistribution.of(df, ["ord"]), F.expr("ord NOT BETWEEN 20 AND 69")
    )
    assert_rows_equal(numbered.rows, zip([*range(20), *range(70, 90)], range(1, 41)))
    assert_rows_equal(rejected_df, [(ord_,) for ord_ in range(20, 70)])


def test_text_is_ordered_by_code_point(spark):
    rows = [
        (origin, id_) for origin in ("🌿", "\uffee", "b", "", "B") for id_ in range(20)
    ]
    numbered = number_rows(
        make_df(spark, rows, "origin string, id bigint"), ["origin", "id"]
    )
    assert collect_tuples(numbered.rows) == [
        (*row, position) for position, row in enumerate(sorted(rows), 1)
    ]


@pytest.mark.parametrize("number", [number_arrivals, number_feed])
def test_numbering_fails_on_null_ord(spark, number):
    df = make_ord_df(spark, [1, None, 2])
    with pytest.raises(PySparkException, match="cannot be numbered"):
        number(df, DataDistribution.of(df, ["ord"])).rows.collect()


def test_numbering_fails_if_source_gains_rows_after_counting(spark, tmp_path):
    source = tmp_path / "ords.csv"
    source.write_text("1\n0\n3\n")
    numbered = number_rows(
        spark.read.csv(str(source), "ord bigint").filter("ord > 0"), "ord"
    )
    source.write_text("1\n2\n3\n")
    with pytest.raises(
        PySparkException, match="changed while they were being numbered"
    ):
        numbered.rows.collect()


def test_range_partitions_are_balanced_with_skewed_sort_key(spark):
    df = make_ord_df(spark, [*range(290), *(2**power for power in range(50, 60))])
    distribution = DataDistribution.of(df, ["ord"])
    partition_sizes = Counter(
        collect_tuples(distribution.arrange(df).select(RANGE, F.spark_partition_id()))
    )
    assert partition_sizes == {(index, index): 10 for index in range(30)}


def test_numbering_shuffles_once_and_avoids_single_partition(spark):
    plan = physical_plan(number_rows(make_ord_df(spark, range(100)), "ord").rows)
    assert plan.count("Exchange") == 1
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("size", [1, 7, 10, 33, 500])
def test_chunks_are_complete_and_ordered_after_one_shuffle(spark, size):
    ords = [number**3 for number in range(-40, 60)]
    chunks_df = chunk_rows(make_ord_df(spark, ords), "ord", size).agg(
        F.sort_array(F.collect_list("ord"))
    )
    assert physical_plan(chunks_df).count("Exchange") == 1
    assert collect_tuples(chunks_df) == list(
        enumerate(
            (tuple(ords[start : start + size]) for start in range(0, 100, size)), 1
        )
    )


def test_preceding_max_propagates_across_ranges(spark):
    values = [index + random.Random(index).randrange(-60, 60) for index in range(200)]
    result_df = with_preceding_max(
        make_df(spark, enumerate(values), "id bigint, value bigint"),
        "id",
        ["value"],
        "best",
    )
    assert_rows_equal(
        result_df.select("id", "best.value"),
        enumerate([None, *accumulate(values[:-1], max)]),
    )


def test_trailing_values_cross_block_boundaries(spark):
    result_df = with_trailing_values(
        spark.range(-3, 5_000).toDF("position"), F.col("position"), 5, "seen"
    )
    assert_rows_equal(
        result_df,
        [
            (position, tuple(range(position, max(position - 5, -4), -1)))
            for position in range(-3, 5_000)
        ],
    )


@pytest.mark.parametrize("ids", [[], [4, 9], [3, 2**40, -1, 8, 5, 7]])
def test_top_k_returns_highest_keys_without_full_sort(spark, ids):
    top_df = top_k_by_key(
        make_df(
            spark, [(id_, str(id_)) for id_ in ids], "id bigint, text string"
        ).repartition(3),
        "id",
        3,
    )
    assert collect_tuples(top_df) == [
        (rank, id_, str(id_))
        for rank, id_ in enumerate(sorted(ids, reverse=True)[:3], 1)
    ]
    assert len(ids) <= 3 or "TakeOrderedAndProject" in physical_plan(top_df)


def test_first_per_key_preserves_nulls(spark):
    df = make_df(
        spark,
        [("a", 5, 2), ("a", None, 1), ("b", 7, 3)],
        "key string, age int, ord bigint",
    )
    assert_rows_equal(
        first_per_key(df, ["key"], ["ord"]), [("a", None, 1), ("b", 7, 3)]
    )
