"""Ingest rows from uploaded files, other tables, external databases and backups."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.times import resolve_load_time
from rollbook.operators.admission import prepare_valid_rows
from rollbook.operators.constraints import (
    conform_to_schema,
    filter_invalid_rows,
    is_invalid,
    filter_valid_rows,
)
from rollbook.operators.loading import assign_ids, insert, restore, append_validated
from rollbook.operators.ordering import (
    POSITION,
    NumberedRows,
    number_accepted,
    number_arrivals,
)
from rollbook.operators.spread import DataDistribution
from rollbook.plans.stores import LOAD_TIME, open_registry, open_visit_log
from rollbook.session import run_concurrently
from rollbook.sources import json_lines
from rollbook.sources.csv_lines import parse_csv_lines, drop_headers
from rollbook.sources.feeds import read_feed
from rollbook.sources.tables import Location
from rollbook.specs import CONTACTS, ID, ORD, USERS, VISITS

USER_CSV_FIELDS = ("full_name", "email", "age")


def parse_user_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into string columns and add a ``fault`` column: 'malformed', 'invalid' or null."""
    parsed = parse_csv_lines(lines, USER_CSV_FIELDS)
    # A cast alone would accept an age with leading or trailing spaces.
    invalid = is_invalid(parsed, USERS) | ~F.col("age").rlike(r"\A[+-]?[0-9]+\z")
    reject_reason = F.when(F.col("malformed"), "malformed").when(invalid, "invalid")
    return parsed.withColumn("fault", reject_reason).drop("malformed")


def parse_visit_lines(lines: DataFrame) -> DataFrame:
    """Parse JSON lines, adding ``message``, ``created_at`` (null if omitted) and ``fault`` (null if valid)."""
    parsed = json_lines.parse_json_lines(lines, ["message", "created_at"])
    created_at_kind = F.col("created_at.kind")
    reject_reason = (
        F.when(F.col("malformed"), "malformed")
        .when(F.col("message.kind") != json_lines.STRING, "bad_message")
        .when(created_at_kind == json_lines.NULL, "null_time")
        .when((created_at_kind != json_lines.ABSENT) & F.isnull("instant"), "bad_time")
    )
    return parsed.withColumn(
        "instant", json_lines.parse_instant(F.col("created_at.text"))
    ).select(
        *lines.columns,
        F.col("message.text").alias("message"),
        F.col("instant").alias("created_at"),
        reject_reason.alias("fault"),
    )


def _number_valid_lines(
    lines: DataFrame, parsed: DataFrame
) -> tuple[NumberedRows, DataFrame]:
    """Split ``parsed`` into numbered valid rows and rejected rows with ``fault`` renamed to ``status``."""
    # Only rejected lines need their raw text after the shuffle.
    parsed = parsed.withColumn("line", F.when(F.isnotnull("fault"), F.col("line")))
    valid, rejected = number_accepted(
        parsed, DataDistribution.of(lines, [ORD]), F.isnull("fault")
    )
    return NumberedRows(
        valid.rows.drop("line", "fault"), valid.count
    ), rejected.withColumnRenamed("fault", "status")


def user_csv_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    now: datetime | None = LOAD_TIME,
) -> DataFrame:
    """Load users from uploaded CSV files and return the status of each non-header line.

    A line is 'malformed' unless it has three correctly quoted fields, and 'invalid' if it violates a
    registry constraint; both are written to ``quarantined_csv_lines``. Other lines are either 'inserted'
    and returned with their stored values, or 'skipped' because the email already exists.
    """
    storage = Location(spark, location)
    lines = read_feed(spark, data_dir, "user_csv_lines")
    registry, (valid, rejected) = run_concurrently(
        spark,
        lambda: open_registry(storage, data_dir),
        lambda: _number_valid_lines(lines, parse_user_lines(drop_headers(lines))),
    )
    users = NumberedRows(
        conform_to_schema(valid.rows.drop("file_name"), USERS), valid.count
    )
    load, _ = run_concurrently(
        spark,
        lambda: append_validated(registry, users, skip_conflicts=True, now=now),
        lambda: storage.quarantine(
            "quarantined_csv_lines", rejected.select(ORD, "file_name", "line", "status")
        ),
    )
    return (
        valid.rows.select(ORD, "file_name")
        .join(load.rows, ORD, "left")
        .selectExpr(
            ORD,
            "file_name",
            "if(id IS NULL, 'skipped', 'inserted') AS status",
            ID,
            *USER_CSV_FIELDS,
        )
        .unionByName(
            rejected.select(ORD, "file_name", "status"), allowMissingColumns=True
        )
    )


def visit_json_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    now: datetime | None = LOAD_TIME,
) -> DataFrame:
    """Load visits from JSON lines and return each line's status and, if inserted, its stored row.

    An omitted ``created_at`` defaults to the load time, but an explicit null is rejected, as with a
    ``NOT NULL`` database column. Rejected lines are written to ``quarantined_json_lines``.
    """
    storage = Location(spark, location)
    lines = read_feed(spark, data_dir, "visit_json_lines").select(ORD, "line")
    parsed = parse_visit_lines(lines).withColumn(
        "created_at", F.coalesce("created_at", resolve_load_time(now))
    )
    visits, (valid, rejected) = run_concurrently(
        spark,
        lambda: open_visit_log(storage, data_dir),
        lambda: _number_valid_lines(lines, parsed),
    )
    load, _ = run_concurrently(
        spark,
        lambda: append_validated(visits, valid),
        lambda: storage.quarantine(
            "quarantined_json_lines", rejected.select(ORD, "line", "status")
        ),
    )
    inserted = load.rows.select(ORD, F.lit("inserted").alias("status"), *VISITS.columns)
    return inserted.unionByName(
        rejected.select(ORD, "status"), allowMissingColumns=True
    )


def migrate_contacts_to_registry(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    now: datetime | None = LOAD_TIME,
) -> DataFrame:
    """Migrate the contacts, which have no constraints, into the registry and return the registry.

    Contacts provide only a name and an email; other columns use their defaults. Contacts that violate
    a registry constraint are written to ``quarantined_contacts``.
    """
    storage = Location(spark, location)
    contacts = read_feed(spark, data_dir, "contact_entries").withColumnRenamed(
        "name", "full_name"
    )
    registry, validated, _ = run_concurrently(
        spark,
        lambda: open_registry(storage, data_dir),
        lambda: prepare_valid_rows(contacts, USERS),
        lambda: storage.quarantine(
            "quarantined_contacts", filter_invalid_rows(contacts, USERS)
        ),
    )
    append_validated(registry, validated, skip_conflicts=True, now=now)
    return registry.read()


def skip_conflicts_nullable_key(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load contacts into a table with a composite unique key on name and email, and return the inserted rows.

    As in SQL, a key containing a null never conflicts, so all such rows are inserted.
    """
    table = Location(spark, location).create(
        replace(CONTACTS, name="unique_contacts", unique=(("name", "email"),))
    )
    load = insert(
        table, read_feed(spark, data_dir, "contact_entries"), skip_conflicts=True
    )
    return load.rows.select(ID, ORD, "name", "email")


def _read_numbered_dumps(
    spark: SparkSession, data_dir: str
) -> tuple[NumberedRows, DataDistribution]:
    dumps = read_feed(spark, data_dir, "user_dumps")
    distribution = DataDistribution.of(dumps, order=["origin", ID], keys=[ID, "email"])
    return number_arrivals(dumps, distribution), distribution


def merge_registries(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge users from other databases into the registry by email and return the ``user_id_map`` table.

    Merged users get new IDs. The table maps each source ID to the registry ID with the same email, so
    that foreign keys to users can be remapped.
    """
    storage = Location(spark, location)
    registry, (dumps, distribution) = run_concurrently(
        spark,
        lambda: open_registry(storage, data_dir),
        lambda: _read_numbered_dumps(spark, data_dir),
    )
    previous_last_id = registry.last_id
    source_rows = dumps.rows.withColumnRenamed(ID, "old_id")
    append_validated(
        registry,
        NumberedRows(source_rows.drop("origin", "old_id"), dumps.count),
        skip_conflicts=True,
    )

    ids_by_email = registry.read().groupBy("email").agg(F.min(ID).alias("new_id"))
    action_expr = f"""
        CASE WHEN new_id <= {previous_last_id}L THEN 'already_stored'
             WHEN new_id = id THEN 'inserted'
             ELSE 'repeat' END AS action"""
    id_map = distribution.lookup(
        assign_ids(source_rows, previous_last_id), ids_by_email, "email", "inner"
    )
    return storage.record(
        "user_id_map", id_map.selectExpr("origin", "old_id", "new_id", action_expr)
    )


def restore_visits_skip_ids(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Restore missing visits from the backup with their original IDs and return the restored rows.

    Existing visits are never overwritten. If the backup has several versions of an ID, the earliest
    is used. Backup rows with nulls are written to ``quarantined_backup``.
    """
    storage = Location(spark, location)
    backup = read_feed(spark, data_dir, "visit_backup")
    visits, _ = run_concurrently(
        spark,
        lambda: open_visit_log(storage, data_dir),
        lambda: storage.quarantine(
            "quarantined_backup", filter_invalid_rows(backup, VISITS)
        ),
    )
    return restore(
        visits, filter_valid_rows(backup, VISITS), order=["created_at", "message"]
    ).rows.drop(ORD)


def restore_users_any_conflict(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Restore users from other databases with their original IDs and return each row's outcome.

    Rows are processed in (origin, ID) order and skipped if their ID (checked first) or email is already
    in use. A skipped row reserves neither key, so a later row may still use them.
    """
    registry, (dumps, distribution) = run_concurrently(
        spark,
        lambda: open_registry(Location(spark, location), data_dir),
        lambda: _read_numbered_dumps(spark, data_dir),
    )
    stored_ids = registry.read(ID).withColumn("taken_at", F.lit(0))
    restored = restore(registry, dumps.rows.withColumn(ORD, F.col(POSITION))).rows
    used_ids = stored_ids.union(restored.select(ID, ORD))
    outcome_expr = f"""
        CASE WHEN taken_at < {POSITION} THEN 'id_taken'
             WHEN taken_at = {POSITION} THEN 'inserted'
             ELSE 'email_taken' END AS outcome"""
    source_rows = dumps.rows.select("origin", ID, "email", POSITION)
    return distribution.lookup(source_rows, used_ids, ID).selectExpr(
        "origin", ID, "email", outcome_expr
    )
