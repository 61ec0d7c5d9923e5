"""Table audits: reconciliation against backups and other databases, and id gap and timestamp order checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.continuity import find_out_of_order_rows, find_id_gaps
from rollbook.operators.reconcile import find_backup_mismatches, summarize_drift
from rollbook.session import run_concurrently
from rollbook.sources.feeds import read_feed
from rollbook.specs import USERS, VISITS


def verify_visit_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every id that differs between the visit log and its backup. An empty result means they match."""
    stored = read_feed(spark, data_dir, "stored_visits")
    backup = read_feed(spark, data_dir, "visit_backup")
    return find_backup_mismatches(
        stored, backup, {"message": "wrong_messages", "created_at": "wrong_times"}
    )


def compare_registries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize drift between the main registry and each other database's registry, matching on id and email.

    See :func:`rollbook.operators.reconcile.summarize_drift` for how rows are classified.
    """
    stored = read_feed(spark, data_dir, "stored_users")
    dumps = read_feed(spark, data_dir, "user_dumps")
    return summarize_drift(
        stored, dumps, source="origin", key="email"
    ).withColumnRenamed("rows", "dump_rows")


def id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id gaps left by skipped, failed or lost inserts, with the timestamps of the adjacent rows."""

    def find_table_gaps(table_name: str, feed: str) -> DataFrame:
        gaps = find_id_gaps(read_feed(spark, data_dir, feed), "created_at")
        return gaps.select(F.lit(table_name).alias("table_name"), "*")

    user_gaps, visit_gaps = run_concurrently(
        spark,
        lambda: find_table_gaps(USERS.name, "stored_users"),
        lambda: find_table_gaps(VISITS.name, "stored_visits"),
    )
    return user_gaps.union(visit_gaps)


def visits_out_of_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits with an earlier timestamp than a visit with a lower id, along with the time difference."""
    return find_out_of_order_rows(
        read_feed(spark, data_dir, "stored_visits"), "created_at"
    )
