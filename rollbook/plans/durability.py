"""Jobs that write tables and demonstrate that the data persists independently of the writer."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import application
from rollbook.operators.loading import insert
from rollbook.operators.reconcile import checksum
from rollbook.plans.stores import open_registry, open_visit_log
from rollbook.session import run_concurrently
from rollbook.sources.exports import archive_by_day
from rollbook.sources.feeds import SCHEMAS, read_feed, values
from rollbook.sources.tables import Location, Table, TableNotFound
from rollbook.specs import CONTACTS, ID, NOTES, TRIAL_NOTES, USERS, VISITS, TableSpec

log = logging.getLogger(__name__)


def _create_and_load_table(
    home: Location, spec: TableSpec, data_dir: str, feed: str
) -> Table:
    return insert(
        home.create(spec, exist_ok=False), read_feed(home.spark, data_dir, feed)
    ).table


def contacts_round_trip(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load a new contacts table, reopen it using only its location, verify its checksum, and return it."""
    path = Location(spark, location).path
    table = _create_and_load_table(
        Location(spark, path), CONTACTS, data_dir, "contact_entries"
    )
    expected_checksum = checksum(table.read())
    del table

    contacts = Location(spark, path).open(CONTACTS.name).read()
    if checksum(contacts) != expected_checksum:
        raise OSError(f"The contacts at {path} changed after they were written.")
    return contacts


def notes_round_trip(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    note: str = "reopened",
) -> DataFrame:
    """Load a new notes table, reopen it by path, append ``note`` with the next id, and return the table."""
    path = _create_and_load_table(
        Location(spark, location), NOTES, data_dir, "note_entries"
    ).path
    notes = Table.open(spark, path)
    insert(notes, values(spark, [(note,)], "text string"))
    return notes.read()


def build_table_inventory(location: Location, names: list[str]) -> DataFrame:
    """Return whether each named table is listed in ``location``, and its row count (null if not found)."""
    listed_names = location.table_names()
    count_dfs = []
    for name in names:
        try:
            count_df = location.open(name).read().groupBy().count()
        except TableNotFound as exc:
            log.info("%s", exc)
            count_df = location.spark.sql("SELECT bigint(NULL) AS count")
        count_dfs.append(
            count_df.select(F.lit(name), F.lit(name in listed_names), "count")
        )
    return reduce(DataFrame.union, count_dfs).toDF("table_name", "listed", "row_count")


def location_inventory(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write five tables, one of them empty, and return the table inventory of that location and of an unused one.

    Tables are isolated by location: 'kept' has every table, and 'fresh' has none.
    """
    storage = Location(spark, location)
    tables = run_concurrently(
        spark,
        partial(open_visit_log, storage, data_dir),
        partial(open_registry, storage, data_dir),
        partial(_create_and_load_table, storage, CONTACTS, data_dir, "contact_entries"),
        partial(_create_and_load_table, storage, NOTES, data_dir, "note_entries"),
        partial(storage.create, TRIAL_NOTES),
    )
    names = [table.spec.name for table in tables]
    inventory = build_table_inventory(Location(spark, storage.path), names).select(
        F.lit("kept").alias("location"), "*"
    )
    return inventory.union(
        build_table_inventory(Location(spark), names).select(F.lit("fresh"), "*")
    )


def stack_stop_and_start(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Start the application twice, sharing only the storage location, and return the users and visits tables."""
    settings = application.Settings(data_dir, Location(spark, location).path)
    application.start(spark, settings)
    application.start(spark, settings)

    storage = Location(spark, settings.location)
    users, visits = (
        storage.open(name).read().withColumn("table_name", F.lit(name))
        for name in (USERS.name, VISITS.name)
    )
    combined = users.unionByName(visits, allowMissingColumns=True)
    return combined.select("table_name", ID, "full_name", "email", "age", "message")


def archive_visits_by_day(
    spark: SparkSession, data_dir: str, location: str | None = None, runs: int = 2
) -> DataFrame:
    """Archive the visit log under ``visit_archive``, partitioned by UTC day, and return daily statistics.

    The write is repeated ``runs`` times to demonstrate that it is idempotent.
    """
    visits = read_feed(spark, data_dir, "stored_visits")
    path = Location(spark, location).child("visit_archive")
    for _ in range(runs):
        archive_by_day(visits, path, "created_at", "visit_day")
    archive = spark.read.schema(f"{SCHEMAS['stored_visits']}, visit_day date").parquet(
        path
    )
    return archive.groupBy("visit_day").agg(
        F.count("*").alias("visits"),
        F.min(ID).alias("lowest_id"),
        F.max(ID).alias("highest_id"),
        F.sum(F.length("message")).alias("message_chars"),
    )
