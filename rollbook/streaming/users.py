"""Streaming jobs for user offers and the user registry."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.operators.admission import BATCH, prepare_valid_rows
from rollbook.operators.constraints import filter_invalid_rows, is_invalid
from rollbook.operators.loading import append_validated
from rollbook.operators.spread import DataDistribution
from rollbook.plans.reports import user_site
from rollbook.plans.stores import open_registry
from rollbook.sources.feeds import deduplicate_feed
from rollbook.sources.keyed import KeyedTable
from rollbook.sources.tables import Location
from rollbook.specs import ID, ORD, USERS, TableSpec
from rollbook.streaming.backfill import backfill
from rollbook.streaming.runner import MicroBatch, cached, start_stream, start_upserts

_BATCH_STATUS_SQL = """
    CASE WHEN invalid_offers > 0 THEN 'rejected'
         WHEN declared_rows = offers THEN 'ready'
         WHEN declared_rows < offers THEN 'overfull'
         ELSE 'waiting' END"""


def follow_user_registry(
    offers: DataFrame, location: Location, trigger: Mapping | None = None
) -> StreamingQuery:
    """Insert the first valid offer for each new email address. Invalid offers go to ``quarantined_offers``.

    Offers may arrive out of order, and duplicates arbitrarily late. The stream is deduplicated on ``ord``,
    so duplicates do not consume ids. Ids increase across micro-batches, and by ``ord`` within each one.
    """
    registry = location.create(USERS)
    quarantine = location.create(
        TableSpec.plain("quarantined_offers", filter_invalid_rows(offers, USERS).schema)
    )

    def quarantine_invalid_offers(batch: MicroBatch, df: DataFrame) -> int | None:
        """Quarantine invalid offers and count all offers in the same pass. Return ``None`` if already committed."""
        quarantine.refresh()
        if batch.reached(quarantine):
            return None
        metrics = Observation()
        quarantine.append(
            filter_invalid_rows(
                df.observe(metrics, F.count("*").alias("offers")), USERS
            ),
            batch.receipt,
        )
        quarantine.compact()
        return metrics.get["offers"]

    def register_users(batch: MicroBatch) -> None:
        with cached(batch.rows) as df:
            offer_count = quarantine_invalid_offers(batch, df)
            distribution = DataDistribution.of(df, [ORD], row_count=offer_count)
            valid_rows = prepare_valid_rows(
                df.drop(BATCH).withColumnRenamed("received_at", "created_at"),
                USERS,
                distribution,
                may_repeat=False,
            )
            append_validated(
                registry, valid_rows, skip_conflicts=True, progress=batch.receipt
            )

    return start_stream(
        deduplicate_feed(offers), "offers", registry, register_users, trigger=trigger
    )


def stream_user_registry(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the offers into the registry, and return the inserted users."""
    output_location = Location(spark, location)
    previous_last_id = open_registry(output_location, data_dir).last_id
    backfill(
        follow_user_registry, output_location, data_dir, ["user_offers"], ascending=ORD
    )
    return output_location.open(USERS.name).read_from(previous_last_id + 1)


def follow_user_pages(
    users: DataFrame, location: Location, trigger: Mapping | None = None
) -> StreamingQuery:
    """Incrementally update the user pages from a stream of users.

    If a micro-batch contains only ids above the current maximum, it fills the last page and appends
    new ones. No other pages are re-rendered.
    """
    site = user_site(location)
    users_table = Location(location.spark, location.child("site")).create(USERS)

    def append(batch: MicroBatch) -> None:
        users_table.append(batch.rows, batch.receipt)

    return start_stream(
        users,
        "users",
        users_table,
        append,
        after=lambda: site.follow(users_table),
        trigger=trigger,
    )


def stream_user_pages(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the stored users into HTML pages under ``site``, and return each page's row count and body."""
    output_location = Location(spark, location)
    backfill(
        follow_user_pages, output_location, data_dir, ["stored_users"], ascending=ID
    )
    site = user_site(output_location)
    if not site.page_count:
        site.follow(Location(spark, output_location.child("site")).open(USERS.name))
    return site.read().select("page_no", "row_count", "body")


def batch_status(location: Location) -> KeyedTable:
    """Open or create the table maintained by :func:`follow_batch_status`."""
    schema = "batch_id bigint, declared_rows int, offers bigint, invalid_offers bigint, status string"
    return KeyedTable.create(location, "batch_status", schema, [BATCH])


def follow_batch_status(
    offers: DataFrame,
    announcements: DataFrame,
    location: Location,
    trigger: Mapping | None = None,
) -> StreamingQuery:
    """Reconcile each batch's offers with its declared row count. Only complete, valid batches are 'ready' to load.

    Either stream may lag the other by any amount. They are unioned and aggregated rather than
    joined, so the aggregation state holds three values per batch instead of its rows.
    """
    flagged_df = deduplicate_feed(
        offers.select(ORD, BATCH, is_invalid(offers, USERS).alias("invalid"))
    )
    status_df = (
        flagged_df.unionByName(
            announcements.select(BATCH, "declared_rows"), allowMissingColumns=True
        )
        .groupBy(BATCH)
        .agg(
            F.max("declared_rows").alias("declared_rows"),
            F.count(ORD).alias("offers"),
            F.count_if("invalid").alias("invalid_offers"),
        )
        .withColumn("status", F.expr(_BATCH_STATUS_SQL))
    )
    return start_upserts(status_df, "batches", batch_status(location), trigger)


def stream_batch_status(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the offers and batch announcements, and return each batch's final status."""
    output_location = Location(spark, location)
    backfill(
        follow_batch_status, output_location, data_dir, ["user_offers", "load_batches"]
    )
    return batch_status(output_location).read()
