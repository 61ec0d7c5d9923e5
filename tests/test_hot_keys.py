"""Data skew tests: a hot key with a third of all rows must not change results or overload a task."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rollbook.operators.spread import (
    MAX_TASKS,
    SORT_KEY,
    SALTS_PER_TASK,
    DataDistribution,
)
from tests.support import assert_rows_equal, physical_plan, collect_tuples


@pytest.fixture(scope="module")
def shuffling(spark):
    """Return a session that forces multi-partition shuffle joins to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "12")
    return session


@pytest.fixture
def rows(shuffling):
    """Return a skewed DataFrame where a third of the rows are identical and some keys are null."""
    return shuffling.range(0, 9_000, numPartitions=24).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 100 > 1 THEN string(id) END AS key"
    )


@pytest.fixture
def by_key(shuffling):
    return shuffling.range(0, 9_000, 2).selectExpr(
        "if(id = 0, 'hot', string(id)) AS key", "id AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(rows, by_key, how):
    distribution = DataDistribution.of(rows, keys=["key"])
    assert distribution.hot["key"]
    assert_rows_equal(
        distribution.lookup(rows, by_key, "key", how),
        collect_tuples(rows.join(by_key, "key", how)),
    )


def test_lookup_splits_hot_key_across_partitions(rows, by_key):
    joined_df = DataDistribution.of(rows, keys=["key"]).lookup(rows, by_key, "key")
    assignments = collect_tuples(joined_df.select("key", F.spark_partition_id()))
    hot_rows_per_partition = Counter(
        partition_id for key, partition_id in assignments if key == "hot"
    )
    assert max(hot_rows_per_partition.values()) < hot_rows_per_partition.total() / 2


@pytest.mark.parametrize(
    ("broadcast_bytes", "is_salted"), [("10k", True), ("100k", False)]
)
def test_salting_covers_all_hot_keys_and_never_broadcasts_replicated_rows(
    spark, monkeypatch, broadcast_bytes, is_salted
):
    monkeypatch.setattr("rollbook.operators.spread.ROWS_PER_TASK", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    skewed_df = session.range(90_000).selectExpr("if(id % 3 = 0, 0, id div 60) AS key")
    lookup_df = session.range(2_000).selectExpr("id AS key", "-id AS value")
    distribution = DataDistribution.of(skewed_df, keys=["key"])
    assert distribution.tasks == MAX_TASKS and len(distribution.hot["key"]) == 1_500
    assert (
        sum(distribution.hot["key"].values()) <= 2 * SALTS_PER_TASK * distribution.tasks
    )

    joined_df = distribution.lookup(skewed_df, lookup_df, "key")
    assert (
        ("SortMergeJoin" in physical_plan(joined_df))
        == ("_salt" in physical_plan(joined_df))
        == is_salted
    )
    assert_rows_equal(
        joined_df, collect_tuples(skewed_df.join(lookup_df, "key", "left"))
    )


def test_uniform_keys_are_not_salted(by_key):
    assert not DataDistribution.of(by_key, keys=["key"]).hot["key"]


@pytest.mark.parametrize("hot", ["'hot'", "NULL"])
def test_gather_colocates_duplicates_and_keys_but_splits_hot_key(shuffling, hot):
    unique_df = shuffling.range(9_000).selectExpr(
        "id AS ord", f"if(id % 3 = 0, {hot}, string(id % 500)) AS key"
    )
    duplicated_df = unique_df.union(unique_df)
    repartitioned_df = DataDistribution.of(duplicated_df, ["ord"], ["key"]).gather(
        duplicated_df, "key"
    )
    assert_rows_equal(repartitioned_df.drop(SORT_KEY), collect_tuples(duplicated_df))
    assert physical_plan(repartitioned_df.distinct()).count("Exchange") == 1

    assignments = set(
        collect_tuples(repartitioned_df.select("ord", "key", F.spark_partition_id()))
    )
    assert len(assignments) == 9_000
    assert (
        len(
            {(key, partition_id) for ord_, key, partition_id in assignments if ord_ % 3}
        )
        == 500
    )
    hot_rows_per_partition = Counter(
        partition_id for ord_, _, partition_id in assignments if ord_ % 3 == 0
    )
    assert max(hot_rows_per_partition.values()) < hot_rows_per_partition.total() / 2


def test_gather_partition_count_scales_with_row_count(shuffling):
    def get_num_partitions(row_count):
        df = shuffling.range(row_count).selectExpr("id AS ord", "id AS key")
        repartitioned_df = DataDistribution.of(df, ["ord"], ["key"]).gather(df, "key")
        return (
            repartitioned_df._jdf.queryExecution()
            .sparkPlan()
            .outputPartitioning()
            .numPartitions()
        )

    assert (
        get_num_partitions(1_000)
        < get_num_partitions(1_000_000)
        < get_num_partitions(100_000_000)
    )


def test_lookup_rejects_joins_that_are_unsafe_to_salt(rows, by_key):
    with pytest.raises(ValueError, match="cannot be a full join"):
        DataDistribution.of(rows, keys=["key"]).lookup(rows, by_key, "key", "full")
    with pytest.raises(ValueError, match="one type on both sides"):
        DataDistribution.of(rows, keys=["key"]).lookup(
            rows, by_key.selectExpr("value AS key"), "key"
        )
