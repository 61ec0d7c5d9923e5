"""Tests that the per-host summary shuffles each run once, even with skew or duplicates. All hosts are synthetic."""

from datetime import timedelta

import pytest

from rollbook.plans import activity, activity_sql
from tests.support import assert_matches_sql, assert_rows_equal, utc, write_tables

NOON = utc(2025, 3, 9, 12)


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with AQE disabled so shuffle partitions are not coalesced, as with large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "12")
    return session


def count_shuffled_rows(df):
    """Execute ``df`` and return the total number of shuffle records written."""

    def sum_shuffle_records(plan):
        metric = plan.metrics().get("shuffleRecordsWritten")
        children = plan.children()
        child_total = sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def run(ord_, host):
    return (ord_, host, f"v{ord_ % 7}", None, NOON - timedelta(hours=ord_ % 701))


@pytest.mark.parametrize("busy_runs", [0, 2_500])
def test_shuffles_only_runs_and_one_summary_per_host(session, tmp_path, busy_runs):
    runs = [run(ord_, f"host{ord_ % 500}") for ord_ in range(5_000)]
    runs += [run(-ord_, "busy") for ord_ in range(1, busy_runs + 1)]
    dataset = write_tables(tmp_path, visit_runs=runs)
    activity_df = activity.host_activity(session, dataset.path)
    assert count_shuffled_rows(activity_df) < len(runs) + 550
    assert_matches_sql(activity_df, dataset, activity_sql.ACTIVITY_PER_HOST)


def test_bulk_duplicates_are_dropped_before_shuffle(session, tmp_path):
    runs = [run(ord_, f"host{ord_ % 50}") for ord_ in range(500)]
    dataset = write_tables(tmp_path, visit_runs=runs + runs[-1:] * 5_000)
    activity_df = activity.host_activity(session, dataset.path)
    assert count_shuffled_rows(activity_df) < 4 * len(runs)
    assert_matches_sql(activity_df, dataset, activity_sql.ACTIVITY_PER_HOST)


def test_host_activity_deduplicates_runs_and_counts_edge_cases(session, tmp_path):
    next_day = NOON + timedelta(days=1)
    runs = [
        (1, "a", "v1", None, NOON),
        (1, "a", "v1", NOON, NOON),
        (1, "a", "v1", None, next_day),
        (2, "a", None, None, NOON),
        (None, "a", "v9", None, NOON),
        (1, "", "v1", None, None),
        (None, "A", "v1", None, NOON),
        (3, None, "v1", None, NOON),
    ]
    assert_rows_equal(
        activity.host_activity(
            session, write_tables(tmp_path, visit_runs=runs * 2).path
        ),
        [
            ("a", 4, NOON, next_day, 2, None, (2, 1, 1)),
            ("", 1, None, None, 0, "v1", (1,)),
            ("A", 1, NOON, NOON, 1, None, ()),
        ],
    )
