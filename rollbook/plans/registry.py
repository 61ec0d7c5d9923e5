"""Load the user offers feed into the registry under different policies for invalid rows and email conflicts."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.admission import (
    BATCH,
    prepare_valid_batches,
    prepare_valid_rows,
    profile_batch_distribution,
)
from rollbook.operators.constraints import filter_invalid_rows
from rollbook.operators.instalments import ResumableLoad
from rollbook.operators.loading import Load, insert, merge, append_validated
from rollbook.operators.ordering import POSITION, number_rows
from rollbook.operators.strict import insert_batches_strictly
from rollbook.plans.stores import (
    LOAD_TIME,
    load_registry,
    open_registry,
    prepare_user_load,
)
from rollbook.session import run_concurrently
from rollbook.sources.feeds import read_feed, values, deduplicate_feed
from rollbook.sources.tables import Location
from rollbook.specs import ID, ORD, USERS

log = logging.getLogger(__name__)

LATE_ARRIVING_USER = ("Новичок", "newcomer@late.invalid", None)
"""Probe user whose assigned ID shows the sequence value after a restart."""


def user_registry_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the offers into the registry and return all users, numbered in ID order.

    A batch with any invalid offer is rejected entirely. Of the remaining offers, the first for each
    new email is inserted. The rest are skipped but still consume an ID, leaving gaps in the sequence.
    """
    registry = load_registry(Location(spark, location), data_dir).table
    listing = number_rows(registry.read(), ID, registry.row_count)
    log.info("The registry holds %d users.", listing.count)
    return listing.rows.select(POSITION, *USERS.columns)


def small_load_into_large_registry(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Incrementally load one day's sign-ups into the registry and return each offer's status.

    An offer is 'rejected' with its batch, 'skipped' because its email already exists, or 'inserted' and
    returned with its stored values. A new registry is first written sorted by email. The email lookup
    uses predicate pushdown to read only the Parquet pages that could contain a match, and existing
    rows are not rewritten.
    """
    storage = Location(spark, location)
    storage.create(
        USERS, initial=read_feed(spark, data_dir, "stored_users").orderBy("email")
    )

    offers = read_feed(spark, data_dir, "signup_offers")
    validated = prepare_valid_batches(offers, USERS)
    load = append_validated(storage.open(USERS.name), validated, skip_conflicts=True)
    status_expr = f"CASE WHEN {POSITION} IS NULL THEN 'rejected' WHEN {ID} IS NULL THEN 'skipped' ELSE 'inserted' END"
    return (
        deduplicate_feed(offers.select(ORD))
        .join(validated.rows.select(ORD, POSITION), ORD, "left")
        .join(load.rows, ORD, "left")
        .selectExpr(
            ORD,
            f"{status_expr} AS status",
            *USERS.columns,
            f"{storage.open(USERS.name).row_count}L AS total_users",
        )
    )


def user_registry_rerun(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    newcomer: tuple[str, str, int | None] = LATE_ARRIVING_USER,
) -> DataFrame:
    """Simulate a restart by loading the offers twice, then inserting one more user.

    The rerun changes no rows but consumes another range of IDs, so ``newcomer`` gets the ID after that
    range. Returns metrics for each stage. Stages share only the storage location and input directory.
    """

    def summarize_stage(stage: str, load: Load) -> DataFrame:
        return load.table.read().selectExpr(
            f"'{stage}' AS stage",
            f"{load.ids_drawn}L AS ids_drawn",
            f"{load.count}L AS inserted",
            "count(*) AS total_users",
            "coalesce(max(id), 0) AS highest_id",
            f"{load.table.last_id}L AS last_id_drawn",
        )

    storage = Location(spark, location)
    loads = {stage: load_registry(storage, data_dir) for stage in ("first", "rerun")}
    late_offer = values(spark, [newcomer], "full_name string, email string, age int")
    loads["newcomer"] = insert(
        storage.open(USERS.name), late_offer, skip_conflicts=True
    )
    return reduce(
        DataFrame.union, (summarize_stage(stage, load) for stage, load in loads.items())
    )


def user_load_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    now: datetime | None = LOAD_TIME,
) -> DataFrame:
    """Load the valid offers, quarantine the invalid ones, and return the inserted users as stored.

    Invalid offers are written to ``quarantined_offers`` with their constraint violations. Valid
    offers in the same batch are still loaded.
    """
    storage = Location(spark, location)
    offers = read_feed(spark, data_dir, "user_offers")
    registry, validated, _ = run_concurrently(
        spark,
        lambda: open_registry(storage, data_dir),
        lambda: prepare_valid_rows(offers.drop(BATCH, "received_at"), USERS),
        lambda: storage.quarantine(
            "quarantined_offers", filter_invalid_rows(offers, USERS)
        ),
    )
    return append_validated(registry, validated, skip_conflicts=True, now=now).rows


def user_upsert_latest(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert the offers into the registry, keeping the latest name and age for each user.

    IDs and creation timestamps are preserved. Returns every user with the merge action applied.
    """
    registry, validated = prepare_user_load(Location(spark, location), data_dir)
    previous_last_id = registry.last_id
    load = merge(registry, validated, update=["full_name", "age"])
    changed = load.rows.withColumn(
        "action", F.expr(f"if(id > {previous_last_id}L, 'inserted', 'updated')")
    )
    unchanged = registry.read_parts(
        [part for part in registry.state.parts if part != load.part]
    )
    return changed.union(unchanged.withColumn("action", F.lit("unchanged"))).drop(ORD)


def user_load_resume(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    instalments: int = 3,
) -> DataFrame:
    """Simulate a failure between a write and its commit, resume the load, and return the registry.

    The resumed load recovers its state from the storage location alone. It skips the committed chunk,
    and rows from the uncommitted write never become visible.
    """
    storage = Location(spark, location)
    offers = read_feed(spark, data_dir, "user_offers")
    interrupted = ResumableLoad(open_registry(storage, data_dir), "user_offers")
    interrupted.begin(offers, instalments)
    interrupted.commit(interrupted.write_next())
    interrupted.write_next()

    resumed = ResumableLoad(storage.open(USERS.name), "user_offers")
    resumed.run(offers, instalments)
    return resumed.table.read("email", ID, "full_name", "age", ORD)


def concurrent_user_loads(
    spark: SparkSession, data_dir: str, location: str | None = None, clients: int = 3
) -> DataFrame:
    """Hash-partition the batches across clients that load into the same registry concurrently.

    Clients share only the storage location and take no locks. Each allocates one contiguous ID range,
    and the first commit wins an email conflict. Returns every user with the ``ord`` of the source
    offer, or null for pre-existing users.
    """
    storage = Location(spark, location)
    offers = read_feed(spark, data_dir, "user_offers")
    _, distribution = run_concurrently(
        spark,
        lambda: open_registry(storage, data_dir),
        lambda: profile_batch_distribution(offers),
    )

    def run_client(client_id: int) -> None:
        validated = prepare_valid_batches(
            offers.filter(F.pmod(F.xxhash64(BATCH), clients) == client_id),
            USERS,
            distribution,
        )
        append_validated(storage.open(USERS.name), validated, skip_conflicts=True)

    run_concurrently(
        spark, *(partial(run_client, client_id) for client_id in range(clients))
    )
    return storage.open(USERS.name).read(*USERS.columns, ORD)


def strict_user_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the batches as plain inserts, rolling back any batch that has an email conflict.

    Returns each batch's outcome; see :func:`rollbook.operators.strict.insert_batches_strictly`.
    """
    offers = read_feed(spark, data_dir, "user_offers")
    registry, distribution = run_concurrently(
        spark,
        lambda: open_registry(Location(spark, location), data_dir),
        lambda: profile_batch_distribution(offers, USERS),
    )
    return insert_batches_strictly(registry, offers, distribution)
