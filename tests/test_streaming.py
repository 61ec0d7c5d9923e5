"""Tests for streaming jobs across micro-batches, restarts and replays. All user data is synthetic."""

import uuid
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rollbook.jobs import CONTINUOUS_JOBS
from rollbook.plans.reports import user_site
from rollbook.plans.stores import open_registry
from rollbook.sources.feeds import SCHEMAS
from rollbook.sources.tables import Table
from rollbook.streaming import users, visits
from rollbook.streaming.backfill import backfill
from rollbook.streaming.inbox import read_inbox, thin_repeats
from rollbook.streaming.runner import STREAM_DEFAULTS
from rollbook.streaming.users_sql import USERS_INSERTED_ON_ARRIVAL
from rollbook.streaming.visits_sql import LATEST_VISITS_WITH_TOTAL
from tests.support import arrow_table, assert_matches_sql, assert_rows_equal, utc

MIDNIGHT = utc(2025, 3, 10)


def timestamp_at(seconds):
    return MIDNIGHT + timedelta(seconds=seconds)


def run(ord_, started=0, delay=1, host="a"):
    return (ord_, host, "v1", timestamp_at(started), timestamp_at(started + delay))


def make_offer(ord_, email, batch=1):
    return (ord_, batch, "Имя", email, None, timestamp_at(ord_))


def deliver(home, job, **rows_by_feed):
    """Write rows to the inbox, then run the job until all available input is processed."""
    start_query, feed_names = CONTINUOUS_JOBS[job]
    streams = [read_inbox(home, feed) for feed in feed_names]
    for feed, rows in rows_by_feed.items():
        pq.write_table(
            arrow_table(rows, SCHEMAS[feed]),
            Path(home.child(f"inbox/{feed}/{uuid.uuid4().hex}.parquet")),
        )
    query = start_query(*streams, home, {"availableNow": True})
    query.awaitTermination()
    return query


def deliver_and_crash(home, job, table_name, **rows_by_feed):
    """Inject a failure right after the micro-batch is committed to ``table_name``, so Spark replays it on restart."""
    original_commit = Table.commit

    def commit_and_fail(self, *args, **kwargs):
        original_commit(self, *args, **kwargs)
        if self.spec.name == table_name and kwargs.get("progress"):
            raise OSError("The process died.")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        StreamingQueryException, match="The process died"
    ):
        monkeypatch.setattr(Table, "commit", commit_and_fail)
        deliver(home, job, **rows_by_feed)


def test_replayed_batch_adds_no_visits_and_preserves_deduplication_state(home):
    deliver_and_crash(home, "visit_log", "visits", visit_runs=[run(9), run(5), run(9)])
    deliver(home, "visit_log")
    query = deliver(home, "visit_log", visit_runs=[run(5), run(1), run(2, host=None)])
    assert_rows_equal(home.open("visits").read("id", "ord"), [(1, 5), (2, 9), (3, 1)])
    assert query.lastProgress.observedMetrics["runs"]["refused"] == 1


@pytest.mark.parametrize("last_commit", ["quarantined_offers", "users"])
def test_replayed_batch_allocates_no_ids_and_quarantines_no_duplicates(
    home, last_commit
):
    first_batch = [
        make_offer(1, "a"),
        make_offer(2, None),
        make_offer(2, None),
        make_offer(3, "a"),
    ]
    deliver_and_crash(home, "user_registry", last_commit, user_offers=first_batch)
    deliver(home, "user_registry")
    deliver(
        home,
        "user_registry",
        user_offers=[*first_batch, make_offer(4, "a"), make_offer(5, "b")],
    )
    assert_rows_equal(
        home.open("users").read("id", "email", "created_at"),
        [(1, "a", timestamp_at(1)), (4, "b", timestamp_at(5))],
    )
    assert_rows_equal(home.open("quarantined_offers").read("ord"), [(2,)])


def test_out_of_order_offer_is_loaded_and_duplicate_consumes_no_id(home):
    deliver(home, "user_registry", user_offers=[make_offer(5, "a")])
    deliver(
        home,
        "user_registry",
        user_offers=[
            make_offer(5, "a"),
            make_offer(1, "late"),
            make_offer(2, None),
            make_offer(6, "b"),
        ],
    )
    assert_rows_equal(
        home.open("users").read("id", "email"), [(1, "a"), (2, "late"), (3, "b")]
    )
    assert_rows_equal(home.open("quarantined_offers").read("ord"), [(2,)])


def test_offer_batch_avoids_redundant_count_and_deduplication(spark, home):
    query = deliver(
        home,
        "user_registry",
        user_offers=[make_offer(ord_, f"user{ord_}") for ord_ in range(50)],
    )
    tracker = spark.sparkContext.statusTracker()
    job_ids = sorted(tracker.getJobIdsForGroup(query.runId))
    # Besides the stages it runs, every job lists the stage upstream of the cached micro-batch.
    stage_counts = [len(tracker.getJobInfo(job_id).stageIds) - 1 for job_id in job_ids]
    # Expected jobs: quarantine, sampling, row counts per range, user registration.
    assert stage_counts == [1, 1, 2, 3]


def test_batches_without_new_valid_offers_allocate_no_ids(home):
    invalid_offers = [
        make_offer(1, None),
        (2, 1, None, "nameless", None, timestamp_at(2)),
        (3, 1, "Имя", "old", 2**31, timestamp_at(3)),
    ]
    valid_offers = [make_offer(4, ""), make_offer(5, "a")]
    for offers in (
        [],
        invalid_offers * 2,
        valid_offers * 2,
        valid_offers + invalid_offers,
        [make_offer(6, "a"), make_offer(7, None), make_offer(8, "b")],
    ):
        deliver(home, "user_registry", user_offers=offers)
    assert_rows_equal(
        home.open("users").read("id", "email"), [(1, ""), (2, "a"), (4, "b")]
    )
    assert_rows_equal(
        home.open("quarantined_offers").read("ord"), [(1,), (2,), (3,), (7,)]
    )


def test_valid_offer_with_null_ord_fails_stream(home):
    with pytest.raises(StreamingQueryException, match="cannot be numbered"):
        deliver(
            home,
            "user_registry",
            user_offers=[
                make_offer(1, "a"),
                (None, 1, "Имя", "b", None, timestamp_at(2)),
            ],
        )
    assert home.open("users").last_id == 0


def test_max_bytes_defers_files_without_data_loss(home):
    stream_df = read_inbox(home, "stored_visits", max_bytes=1)
    for id_ in range(3):
        visit_table = arrow_table(
            [(id_, "m", timestamp_at(0))], SCHEMAS["stored_visits"]
        )
        pq.write_table(visit_table, home.child(f"inbox/stored_visits/{id_}"))
    visits.follow_latest_visits(
        stream_df, home, {"availableNow": True}
    ).awaitTermination()
    assert home.open("latest_visits").state.progress == {
        "total_rows": 3,
        "stream:visits": 2,
    }


def test_backfill_starts_query_twice_regardless_of_batch_count(home, awkward):
    initial_last_id = open_registry(home, awkward.path).last_id
    start_query_spy = Mock(wraps=users.follow_user_registry)
    batch_bytes = Path(awkward.path, "user_offers.parquet").stat().st_size // 5 + 1
    backfill(
        start_query_spy,
        home,
        awkward.path,
        ["user_offers"],
        ascending="ord",
        delivery_bytes=batch_bytes,
    )
    assert (start_query_spy.call_count, home.open("users").state.progress) == (
        2,
        {"stream:offers": 4},
    )
    assert_matches_sql(
        home.open("users").read_from(initial_last_id + 1),
        awkward,
        USERS_INSERTED_ON_ARRIVAL,
    )


def test_hourly_counts_include_late_runs_and_ignore_duplicates(home):
    deliver_and_crash(
        home,
        "hourly_visits",
        "hourly_visits",
        visit_runs=[run(1), run(2, started=3_600, delay=600)],
    )
    deliver(home, "hourly_visits")
    assert_rows_equal(
        visits.hourly_visits(home).read(),
        [(timestamp_at(0), 1, 0), (timestamp_at(3_600), 1, 0)],
    )
    deliver(
        home,
        "hourly_visits",
        visit_runs=[run(1), run(3, started=3_599, delay=40 * 86_400)],
    )
    assert_rows_equal(
        visits.hourly_visits(home).read(),
        [(timestamp_at(0), 2, 1), (timestamp_at(3_600), 1, 0)],
    )


def test_late_run_merges_and_replaces_adjacent_bursts(home):
    deliver(
        home,
        "restart_bursts",
        visit_runs=[run(1, -70), run(2, -60), run(3, 60), run(4, 0, host="b")],
    )
    assert visits.run_bursts(home).read().count() == 3
    deliver(home, "restart_bursts", visit_runs=[run(5, 0), run(3, 60), run(6, 121)])
    assert_rows_equal(
        visits.run_bursts(home).read(),
        [
            ("a", timestamp_at(-70), timestamp_at(60), 4),
            ("a", timestamp_at(121), timestamp_at(121), 1),
            ("b", timestamp_at(0), timestamp_at(0), 1),
        ],
    )


def test_late_visit_with_low_id_only_increments_total(home):
    deliver(
        home,
        "latest_visits",
        stored_visits=[(id_, "m", timestamp_at(0)) for id_ in range(10, 16)],
    )
    deliver_and_crash(
        home,
        "latest_visits",
        "latest_visits",
        stored_visits=[(1, "late", timestamp_at(99))],
    )
    deliver(home, "latest_visits")
    expected = [(position, 16 - position, 7) for position in range(1, 6)]
    assert_rows_equal(
        home.open("latest_visits").read("position", "id", "total_rows"), expected
    )


def test_load_batch_is_ready_when_complete_regardless_of_stream_order(home):
    def read_statuses():
        return users.batch_status(home).read().select("batch_id", "status")

    deliver(
        home,
        "batch_status",
        user_offers=[make_offer(1, "a")],
        load_batches=[(2, "h", "v1", timestamp_at(0), 1)],
    )
    assert_rows_equal(read_statuses(), [(1, "waiting"), (2, "waiting")])
    later_offers = [
        make_offer(1, "a"),
        make_offer(2, "b", batch=2),
        make_offer(3, "c", batch=2),
        make_offer(4, None, batch=3),
    ]
    deliver(
        home,
        "batch_status",
        user_offers=later_offers,
        load_batches=[(1, "h", "v1", timestamp_at(0), 1)],
    )
    assert_rows_equal(read_statuses(), [(1, "ready"), (2, "overfull"), (3, "rejected")])


def test_pages_recover_from_crash_between_commit_and_publish(home):
    user_rows = [
        (id_, "Имя", f"user{id_}", None, timestamp_at(0)) for id_ in range(250)
    ]
    deliver(home, "user_pages", stored_users=user_rows[:150])
    deliver_and_crash(home, "user_pages", "users", stored_users=user_rows[150:])
    deliver(home, "user_pages")
    pages_df = user_site(home).index().select("page_no", "row_count", "action")
    assert_rows_equal(
        pages_df, [(1, 100, "kept"), (2, 100, "rewritten"), (3, 50, "new")]
    )


def test_interrupted_backfill_resumes_without_duplicates(spark, home, awkward):
    query_starters = iter([visits.follow_latest_visits])
    with pytest.raises(StopIteration):
        backfill(
            lambda *args, **kwargs: next(query_starters)(*args, **kwargs),
            home,
            awkward.path,
            ["stored_visits"],
        )
    assert_matches_sql(
        visits.stream_latest_visits(spark, awkward.path, home.path),
        awkward,
        LATEST_VISITS_WITH_TOTAL,
    )


def test_starting_stream_preserves_session_config(spark, home):
    deliver(home, "latest_visits")
    assert [spark.conf.get(key, None) for key in STREAM_DEFAULTS] == [None] * len(
        STREAM_DEFAULTS
    )


def test_partial_deduplication_keeps_distinct_rows_and_drops_most_duplicates(spark):
    skewed_df = spark.range(0, 30_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, 0, id) AS ord"
    )
    result_df = thin_repeats(skewed_df)
    assert result_df.distinct().count() == skewed_df.distinct().count()
    assert result_df.filter("ord = 0").count() <= 4
