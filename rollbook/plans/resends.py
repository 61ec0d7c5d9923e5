"""Reports on duplicates caused by client restarts or transport redelivery, and the ids they waste."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.digests import content_digest
from rollbook.functions.times import to_utc_date
from rollbook.operators.admission import BATCH, RECEIVED_AT
from rollbook.operators.dry_run import DryRun
from rollbook.operators.spread import DataDistribution
from rollbook.session import materialize_counting
from rollbook.sources.feeds import AT_LEAST_ONCE_FEEDS, read_feed, deduplicate_feed
from rollbook.specs import ORD, USERS


def resent_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batches that duplicate an earlier batch's content, as happens on every client restart.

    A duplicate batch inserts no users but still consumes ids. The comparison ignores row order.
    Each result includes the first batch with that content and the total number of times it was sent.
    """
    content_cols = ["full_name", "email", "age"]
    offers = deduplicate_feed(
        read_feed(spark, data_dir, "user_offers").select(ORD, BATCH, *content_cols)
    )
    batches, batch_count = materialize_counting(
        offers.groupBy(BATCH).agg(
            content_digest(content_cols).alias("content"), F.min(ORD).alias(ORD)
        )
    )
    original_batches = (
        batches.groupBy("content")
        .agg(
            F.min_by(BATCH, ORD).alias("original_batch_id"),
            F.count("*").alias("times_sent"),
        )
        .filter("times_sent > 1")
    )
    return (
        DataDistribution.of(batches, keys=["content"], row_count=batch_count)
        .lookup(batches, original_batches, "content", "inner")
        .filter(f"{BATCH} <> original_batch_id")
        .selectExpr(BATCH, "original_batch_id", "content.rows AS offers", "times_sent")
    )


def id_waste_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ids each client host's pending batches would consume, and those wasted on skipped offers.

    Identifies the clients to fix when an id sequence is exhausted. Batches with no known host are grouped under null.
    """
    offers = read_feed(spark, data_dir, "user_offers")
    stored_users = read_feed(spark, data_dir, "stored_users")
    return (
        DryRun.of(offers, stored_users, USERS)
        .batch_outcomes()
        .join(read_feed(spark, data_dir, "load_batches"), BATCH, "left")
        .groupBy("host")
        .agg(
            F.expr("count(*) AS batches"),
            F.expr("sum(inserted + skipped) AS ids_drawn"),
            F.expr("sum(skipped) AS ids_wasted"),
        )
    )


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered row count, duplicate count and maximum copies of any row, per feed and UTC day."""
    deliveries = [
        read_feed(spark, data_dir, feed).select(
            F.lit(feed).alias("feed"), to_utc_date(RECEIVED_AT).alias("day"), ORD
        )
        for feed in AT_LEAST_ONCE_FEEDS
    ]
    return (
        reduce(DataFrame.union, deliveries)
        .groupBy("feed", "day", ORD)
        .agg(F.count("*").alias("copies"))
        .groupBy("feed", F.col("day").alias("received_day"))
        .agg(
            F.expr("sum(copies) AS delivered"),
            F.expr("sum(copies - 1) AS repeats"),
            F.expr("max(copies) AS most_copies"),
        )
    )
