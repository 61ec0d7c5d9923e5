"""Test that estimates match brute-force results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pytest

from rollbook.operators.sketches import MembershipFilter, frequent_values
from rollbook.plans import estimates
from tests.support import (
    assert_rows_equal,
    physical_plan,
    collect_tuples,
    utc,
    write_tables,
)


@pytest.fixture(params=["large", "awkward", "empty"])
def data(request):
    """Provide the test datasets, including the largest because sketches are exact on small inputs."""
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_emails(spark, data):
    incoming_emails = {offer.email for offer in data.rows("user_offers")} - {None}
    stored_emails = {user.email for user in data.rows("stored_users")}
    union_count = len(incoming_emails | stored_emails)
    new_count = pytest.approx(
        len(incoming_emails - stored_emails), abs=max(2, 0.05 * union_count)
    )
    assert collect_tuples(estimates.approx_new_emails(spark, data.path)) == [
        (
            approx_count(len(incoming_emails)),
            len(stored_emails),
            approx_count(union_count),
            new_count,
        )
    ]


def test_active_hosts(spark, data):
    hosts_by_day = defaultdict(set)
    for run in data.rows("visit_runs"):
        if run.host is not None:
            hosts_by_day[run.received_at.date()].add(run.host)

    def count_hosts(last_day, window_days):
        return approx_count(
            len(
                set().union(
                    *(
                        hosts_by_day[day]
                        for day in hosts_by_day
                        if 0 <= (last_day - day).days < window_days
                    )
                )
            )
        )

    expected = [
        (day, count_hosts(day, 1), count_hosts(day, 7), count_hosts(day, 10_000))
        for day in sorted(hosts_by_day)
    ]
    assert (
        sorted(collect_tuples(estimates.approx_active_hosts(spark, data.path)))
        == expected
    )


def test_frequent_emails(spark, data):
    counts = Counter(
        offer.email for offer in data.rows("user_offers") if offer.email is not None
    )
    total = counts.total()
    estimated_counts = dict(
        collect_tuples(estimates.approx_hot_emails(spark, data.path))
    )
    assert {
        email for email, count in counts.items() if count >= 0.005 * total
    } <= estimated_counts.keys()
    for email, estimate in estimated_counts.items():
        assert counts[email] >= 0.004 * total
        assert abs(estimate - counts[email]) <= 0.0005 * total


@pytest.mark.parametrize("is_frequent", ["id < 1000", "id >= 199000", "id % 200 = 0"])
def test_value_at_frequency_threshold_is_found_in_any_row_order(spark, is_frequent):
    df = spark.range(0, 200_000, numPartitions=2).selectExpr(
        f"if({is_frequent}, '', string(id)) AS value"
    )
    assert collect_tuples(frequent_values(df, "value", share=0.005)) == [
        ("", pytest.approx(1_000, abs=100))
    ]


def test_delivery_delay_quantiles(spark, data):
    delays_by_version = defaultdict(list)
    for run in data.arrivals("visit_runs"):
        if run.started_at is not None:
            delays_by_version[run.app_version].append(
                (run.received_at - run.started_at) // timedelta(microseconds=1)
            )

    result = collect_tuples(estimates.approx_delivery_delay(spark, data.path))
    assert Counter(row[:2] for row in result) == Counter(
        (version, len(delays)) for version, delays in delays_by_version.items()
    )
    for version, run_count, *quantiles in result:
        sorted_delays = sorted(delays_by_version[version])
        assert quantiles == sorted(quantiles)
        for probability, delay in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank = bisect_left(sorted_delays, delay)
            upper_rank = bisect_right(sorted_delays, delay)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (probability + 0.002) * run_count + 1
                and upper_rank >= (probability - 0.002) * run_count - 1
            )


@pytest.mark.parametrize("year", [1, 1601])
def test_large_delays_from_unset_clock_keep_full_precision(spark, tmp_path, year):
    runs = [
        (
            ord_,
            "host",
            "v1",
            utc(year, 1, 1),
            utc(2025, 1, 2, 3, 4, 5, 123_457 + 8 * ord_),
        )
        for ord_ in range(20)
    ]
    test_delivery_delay_quantiles(spark, write_tables(tmp_path, visit_runs=runs))


def test_email_membership_filter_is_compact_with_no_false_negatives(spark, data, home):
    incoming_emails = {
        offer.email[:120]
        for offer in data.rows("user_offers")
        if offer.email is not None
    }
    stored_emails = {user.email for user in data.rows("stored_users")}
    result = collect_tuples(
        estimates.approx_stored_email_screen(spark, data.path, home.path)
    )
    assert sorted(email for email, _ in result) == sorted(incoming_emails)

    positives = {email for email, maybe_stored in result if maybe_stored}
    assert incoming_emails & stored_emails <= positives
    assert (
        len(positives - stored_emails)
        <= 0.002 * len(incoming_emails - stored_emails) + 5
    )
    files = [file for file in Path(home.path).rglob("*") if file.is_file()]
    assert (
        0 < sum(file.stat().st_size for file in files) <= 4 * len(stored_emails) + 8_192
    )


def test_large_membership_filter_shuffles_probe_values_once(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    membership_filter = MembershipFilter.of(session.range(500), "id", 500)
    probe_df = session.range(3_000).selectExpr("id % 1000 AS id")
    expected = collect_tuples(membership_filter.screen(probe_df, "id", "maybe"))
    monkeypatch.setattr("rollbook.operators.sketches._FEW_BLOCKS", 0)
    result_df = membership_filter.screen(probe_df, "id", "maybe")
    assert (
        physical_plan(result_df).count("Exchange") == 2
    ), "one for the summary and one for the values"
    assert_rows_equal(result_df, expected)
