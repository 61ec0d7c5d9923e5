"""Tests for model accuracy on holdout data and for leakage of holdout data into training."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from rollbook.operators.forecast import WeeklySeasonalModel
from rollbook.plans.activity import visit_volume_forecast
from rollbook.plans.identity import duplicate_account_model, score_account_pairs
from rollbook.sources.feeds import read_feed
from tests.support import assert_rows_equal, collect_tuples, utc, write_tables

HOUR = timedelta(hours=1)


def area_under_curve(scored_rows):
    positive_scores = [score for _, label, score in scored_rows if label]
    negative_scores = sorted(score for _, label, score in scored_rows if label is False)
    return fmean(
        (bisect_left(negative_scores, score) + bisect_right(negative_scores, score)) / 2
        for score in positive_scores
    ) / len(negative_scores)


def get_scores_by_review(reviews_df, users_df):
    return {
        review_id: score
        for review_id, _, score in collect_tuples(
            score_account_pairs(reviews_df, users_df).pairs
        )
    }


@pytest.fixture
def reviews(spark, supplied):
    return read_feed(spark, supplied.path, "account_reviews")


@pytest.fixture
def users(spark, supplied):
    return read_feed(spark, supplied.path, "stored_users")


def test_scores_every_review_where_both_users_exist(spark, data):
    user_ids = {user.id for user in data.rows("stored_users")}
    valid_reviews = [
        review
        for review in data.rows("account_reviews")
        if {review.left_id, review.right_id} <= user_ids
    ]
    scored_df = duplicate_account_model(spark, data.path)
    assert_rows_equal(
        scored_df.drop("score"),
        [(review.review_id, review.same_person) for review in valid_reviews],
    )
    assert all(0 <= score <= 1 for *_, score in collect_tuples(scored_df))


def test_auc_meets_threshold_and_matches_logged_value(spark, large, caplog):
    caplog.set_level("INFO", "rollbook.plans.identity")
    auc = area_under_curve(collect_tuples(duplicate_account_model(spark, large.path)))
    assert auc >= 0.85
    assert caplog.records[-1].args == (pytest.approx(auc),)


def test_pair_scores_are_symmetric(reviews, users):
    swapped_df = reviews.withColumns(
        {"left_id": F.col("right_id"), "right_id": F.col("left_id")}
    )
    assert get_scores_by_review(swapped_df, users) == get_scores_by_review(
        reviews, users
    )


def test_pair_labels_do_not_leak_into_own_score(reviews, users):
    before = get_scores_by_review(reviews, users)
    review_id = min(before)
    flipped_labels_df = reviews.filter(F.col("review_id") == review_id).selectExpr(
        "explode(sequence(-50L, -1L))",
        "right_id",
        "left_id",
        "NOT same_person <=> true",
    )
    after = get_scores_by_review(reviews.union(flipped_labels_df), users)
    assert after[review_id] == before[review_id]
    assert any(after[other_id] != before[other_id] for other_id in before)


def test_single_class_labels_yield_neutral_scores(reviews, users):
    assert set(
        get_scores_by_review(reviews.filter("same_person IS NOT false"), users).values()
    ) == {0.5}


def test_forecast_covers_last_two_weeks(spark, data):
    runs = [run for run in data.arrivals("visit_runs") if run.host is not None]
    counts = Counter(
        run.received_at.replace(minute=0, second=0, microsecond=0) for run in runs
    )
    has_four_weeks = counts and max(counts) - min(counts) >= 671 * HOUR
    hours = [
        max(counts) - offset * HOUR for offset in range(336 if has_four_weeks else 0)
    ]
    forecast = sorted(
        collect_tuples(visit_volume_forecast(spark, data.path)), reverse=True
    )
    assert [row[:2] for row in forecast] == [(hour, counts[hour]) for hour in hours]
    assert all(0 <= predicted <= len(runs) for *_, predicted in forecast)


def test_forecast_mse_is_at_most_half_of_mean_baseline(spark, large):
    runs = [run for run in large.arrivals("visit_runs") if run.host is not None]
    counts = Counter(
        run.received_at.replace(minute=0, second=0, microsecond=0) for run in runs
    )
    first_hour = min(counts)
    hours = [
        first_hour + offset * HOUR
        for offset in range((max(counts) - first_hour) // HOUR + 1)
    ]
    training_mean = fmean(counts[hour] for hour in hours[:-336])

    forecast = sorted(collect_tuples(visit_volume_forecast(spark, large.path)))
    assert [row[:2] for row in forecast] == [
        (hour, counts[hour]) for hour in hours[-336:]
    ]
    mse = fmean((actual - predicted) ** 2 for _, actual, predicted in forecast)
    assert mse <= fmean((actual - training_mean) ** 2 for _, actual, _ in forecast) / 2


def run_forecast(spark, data_dir, hours):
    runs = [
        (ord_, "host", None, None, utc(2025, 3, 1) + hour * HOUR)
        for ord_, hour in enumerate(hours)
    ]
    return sorted(
        collect_tuples(
            visit_volume_forecast(spark, write_tables(data_dir, visit_runs=runs).path)
        )
    )


def test_holdout_counts_do_not_affect_predictions(spark, tmp_path):
    hours = [*range(0, 300, 7), 671]
    baseline_forecast = run_forecast(spark, tmp_path / "quiet", hours)
    spike_forecast = run_forecast(spark, tmp_path / "busy", hours + [336] * 50)
    assert len(baseline_forecast) == 336 and spike_forecast[0][1] == 50
    assert [row[2] for row in spike_forecast] == [row[2] for row in baseline_forecast]
    assert all(0 <= row[2] < 10 for row in baseline_forecast)


@pytest.mark.parametrize("hours", [[], [0, 670]])
def test_forecast_is_empty_with_under_four_weeks_of_history(spark, tmp_path, hours):
    assert run_forecast(spark, tmp_path, hours) == []


def test_model_fits_noiseless_seasonality_and_trend(spark):
    count_expr = "(1000 + id) * (1 + id % 24) * if(id % 168 < 48, 1, 3)"
    hourly_df = spark.range(5, 1_000).selectExpr("id AS hour", f"{count_expr} AS count")
    model = WeeklySeasonalModel.fit(hourly_df, first_hour=5, end_hour=700)
    for count, predicted in collect_tuples(
        hourly_df.select("count", model.predict(F.col("hour")))
    ):
        assert predicted == pytest.approx(count, rel=1e-3)
