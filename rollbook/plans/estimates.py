"""Sketch-based approximations of metrics that would need a full feed shuffle to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.times import micros_between, to_utc_date
from rollbook.operators.constraints import conform_to_schema
from rollbook.operators.sketches import (
    MembershipFilter,
    distinct_sketch,
    coalesce_for_sketching,
    frequent_values,
)
from rollbook.sources.feeds import read_feed, deduplicate_feed
from rollbook.sources.tables import Location
from rollbook.specs import ORD, USERS, TableSpec

EMAIL_FILTER = "email_filter"
DELAY_SKETCH_SIZE = 8_192


def approx_new_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct emails in the feed, and how many of them are not in the registry."""
    offers, users = (
        coalesce_for_sketching(read_feed(spark, data_dir, feed))
        for feed in ("user_offers", "stored_users")
    )
    email_sketch = distinct_sketch(F.col("email"))
    incoming_sketch = offers.agg(email_sketch.alias("offered"))
    stored_sketch = users.agg(email_sketch.alias("stored"), F.count("*").alias("users"))
    return (
        incoming_sketch.unionByName(stored_sketch, allowMissingColumns=True)
        .selectExpr(
            "hll_sketch_estimate(hll_union_agg(offered)) AS offered_emails",
            "sum(users) AS stored_emails",
            "hll_sketch_estimate(hll_union_agg(coalesce(offered, stored))) AS combined_emails",
            "hll_sketch_estimate(hll_union_agg(stored)) AS known_emails",
        )
        .withColumn(
            "new_emails",
            F.expr(
                "least(offered_emails, greatest(0, combined_emails - known_emails))"
            ),
        )
        .drop("known_emails")
    )


def approx_active_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative counts of distinct active hosts for each UTC day."""
    runs = read_feed(spark, data_dir, "visit_runs").filter("host IS NOT NULL")
    daily = runs.groupBy(to_utc_date("received_at").alias("visit_day")).agg(
        distinct_sketch(F.col("host")).alias("hosts")
    )
    # This unpartitioned window processes only one sketch per day, regardless of log size.
    day_window = Window.orderBy(F.unix_date("visit_day"))
    return daily.select(
        "visit_day",
        F.hll_sketch_estimate("hosts").alias("day_hosts"),
        F.hll_sketch_estimate(
            F.hll_union_agg("hosts").over(day_window.rangeBetween(-6, 0))
        ).alias("week_hosts"),
        F.hll_sketch_estimate(F.hll_union_agg("hosts").over(day_window)).alias(
            "all_hosts"
        ),
    )


def approx_hot_emails(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Return the emails that make up roughly ``share`` or more of the feed's rows. Each occurrence consumes an id."""
    offers = read_feed(spark, data_dir, "user_offers")
    return frequent_values(offers, "email", share).withColumnRenamed(
        "count", "estimated_rows"
    )


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 delivery delay of runs for each client version.

    Each percentile is an observed delay, with a rank error within 0.04% with high probability. The sketch uses
    64-bit integers because the delay of a client with an unset clock exceeds the precision of a double.
    """
    runs = read_feed(spark, data_dir, "visit_runs").filter("started_at IS NOT NULL")
    delays = runs.select(
        ORD, "app_version", micros_between("started_at", "received_at").alias("delay")
    )
    percentiles = (
        f"kll_sketch_get_quantile_bigint(delays, {p / 100}D) AS p{p}_micros"
        for p in (50, 90, 99)
    )
    return (
        deduplicate_feed(delays)
        .groupBy("app_version")
        .agg(
            F.expr("count(*) AS runs"),
            F.expr(f"kll_sketch_agg_bigint(delay, {DELAY_SKETCH_SIZE}) AS delays"),
        )
        .selectExpr("app_version", "runs", *percentiles)
    )


def save_email_filter(location: Location, users: DataFrame) -> None:
    """Build a membership filter from the emails in ``users`` and overwrite the ``email_filter`` table with it."""
    email_filter = MembershipFilter.of(users, "email", users.count())
    table = location.create(TableSpec.plain(EMAIL_FILTER, email_filter.blocks.schema))
    table.replace(
        email_filter.blocks, progress={"block_count": email_filter.block_count}
    )


def open_email_filter(location: Location) -> MembershipFilter:
    """Load the membership filter written by :func:`save_email_filter`."""
    table = location.open(EMAIL_FILTER)
    return MembershipFilter(table.read(), table.state.progress["block_count"])


def approx_stored_email_screen(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Check incoming emails against a saved membership filter of the registry, without rescanning the registry.

    There are no false negatives: if ``maybe_stored`` is false, the email is new and needs no lookup.
    """
    storage = Location(spark, location)
    save_email_filter(storage, read_feed(spark, data_dir, "stored_users"))
    emails = conform_to_schema(
        read_feed(spark, data_dir, "user_offers").select("email").dropna(), USERS
    )
    return open_email_filter(storage).screen(emails, "email", "maybe_stored")
