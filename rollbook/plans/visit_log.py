"""Visit log jobs: each client run appends a row, then reads the row count and the latest rows."""

from __future__ import annotations

import logging
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import captions
from rollbook.captions import LATEST_VISITS_LIMIT
from rollbook.functions.text import format_template
from rollbook.functions.times import format_timestamp
from rollbook.operators.layout import render_report_lines
from rollbook.operators.loading import assign_ids, insert, append_validated
from rollbook.operators.ordering import (
    POSITION,
    NumberedRows,
    top_k_by_key,
    with_trailing_values,
)
from rollbook.plans.stores import prepare_visits, open_seeded_visit_log, open_visit_log
from rollbook.session import run_concurrently
from rollbook.sources.feeds import read_feed
from rollbook.sources.tables import Location, Table
from rollbook.specs import ID, ORD, VISITS

log = logging.getLogger(__name__)

FIRST_START = datetime(2025, 1, 1, tzinfo=timezone.utc)


def format_visit(template: str) -> Column:
    """Format a visit using a template from :mod:`rollbook.captions`."""
    return format_template(template, created_at=format_timestamp("created_at"))


def build_visit_summary(visits: Table) -> DataFrame:
    """Return report lines (``line_no``, ``line``) with the row count and latest visits. Reads only the log's tail."""
    latest_rows = NumberedRows(
        top_k_by_key(visits.read_tail(LATEST_VISITS_LIMIT), ID, LATEST_VISITS_LIMIT),
        min(LATEST_VISITS_LIMIT, visits.row_count),
    )
    header = [
        captions.VISIT_TOTAL.format(count=visits.row_count),
        captions.LATEST_VISITS_HEADING.format(count=LATEST_VISITS_LIMIT),
    ]
    return render_report_lines(latest_rows, format_visit(captions.VISIT_LINE), header)


def visit_log_append(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append one visit per client run and return the inserted rows with their receipts.

    Runs with a null host have no message and are quarantined in ``refused_runs``. Logs the updated
    row count and the latest visits.
    """
    storage = Location(spark, location)
    runs = read_feed(spark, data_dir, "visit_runs")
    visits, valid_visits, _ = run_concurrently(
        spark,
        lambda: open_visit_log(storage, data_dir),
        lambda: prepare_visits(runs),
        lambda: storage.quarantine("refused_runs", runs.filter("host IS NULL")),
    )
    load = append_validated(visits, valid_visits)
    for _, line in sorted(build_visit_summary(visits).collect()):
        log.info("%s", line)
    return load.rows.select(
        ORD, *VISITS.columns, format_visit(captions.VISIT_RECEIPT).alias("receipt")
    )


def visit_log_first_start(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    now: datetime | None = FIRST_START,
) -> DataFrame:
    """Initialize a visit log, reopen it, append all runs, and return its summary lines.

    The seed row is written only on creation, so the first run gets id 2.
    """
    storage = Location(spark, location)
    runs = read_feed(spark, data_dir, "visit_runs")
    _, valid_visits = run_concurrently(
        spark, lambda: open_seeded_visit_log(storage, now), lambda: prepare_visits(runs)
    )
    visits = open_seeded_visit_log(storage, now)
    append_validated(visits, valid_visits)
    return build_visit_summary(visits)


def visit_log_restart(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return visit log statistics before the clients run, after their first run, and after a restart.

    A restart counts as a new run, so the second load appends as many rows as the first. It reopens
    the log using only its location, and must continue the id sequence from the first load.
    """
    storage = Location(spark, location)
    snapshots = {"before": open_visit_log(storage, data_dir).read()}
    for stage in ("first_run", "restart"):
        valid_visits = prepare_visits(read_feed(spark, data_dir, "visit_runs"))
        snapshots[stage] = append_validated(
            storage.open(VISITS.name), valid_visits
        ).table.read()

    # Aggregate all snapshots in one pass. Adding a null row to each ensures an empty log still gets a result row.
    null_row = spark.sql("SELECT NULL, NULL")
    stage_dfs = [
        df.select(ID, "message").union(null_row).withColumn("stage", F.lit(stage))
        for stage, df in snapshots.items()
    ]
    return (
        reduce(DataFrame.union, stage_dfs)
        .groupBy("stage")
        .agg(
            F.count(ID).alias("total_rows"),
            F.count_distinct(ID).alias("distinct_ids"),
            F.max(ID).alias("highest_id"),
            F.count_distinct("message").alias("distinct_messages"),
        )
    )


def visit_run_readbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and latest visits that each client run would read right after its own insert.

    Runs are applied sequentially by ``ord``. Nothing is written.
    """
    stored_visits = read_feed(spark, data_dir, "stored_visits")
    runs = read_feed(spark, data_dir, "visit_runs")
    stats = stored_visits.agg(F.count("*"), F.max(ID))
    (stored_count, last_id), valid_visits = run_concurrently(
        spark, stats.first, lambda: prepare_visits(runs)
    )
    # Number the stored visits in the first runs' lookback window from 0 downwards, so they precede the new rows.
    lookback_visits = top_k_by_key(
        stored_visits, ID, LATEST_VISITS_LIMIT - 1
    ).withColumn(POSITION, 1 - F.col(POSITION))
    visits = assign_ids(valid_visits.rows, last_id or 0).unionByName(
        lookback_visits, allowMissingColumns=True
    )
    return (
        with_trailing_values(
            visits, F.struct(ID, "message"), LATEST_VISITS_LIMIT, "seen"
        )
        .filter(f"{POSITION} > 0")
        .selectExpr(
            ORD,
            ID,
            f"{POSITION} + {stored_count} AS total_rows",
            "seen.id AS latest_ids",
            "seen.message AS latest_messages",
        )
    )


def latest_visits(
    spark: SparkSession, data_dir: str, k: int = LATEST_VISITS_LIMIT
) -> DataFrame:
    """Return the ``k`` latest stored visits, ranked by descending id rather than by timestamp."""
    return top_k_by_key(read_feed(spark, data_dir, "stored_visits"), ID, k)


def renumber_visit_log(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Copy the stored visits into a new log with consecutive ids from 1, and return each with its ``old_id``.

    Order, messages and timestamps are preserved. Use this to migrate a log whose ids exceed 32 bits
    to a database with a 32-bit serial column.
    """
    visits = Location(spark, location).create(VISITS, exist_ok=False)
    load = insert(
        visits, read_feed(spark, data_dir, "stored_visits").withColumnRenamed(ID, ORD)
    )
    return load.rows.withColumnRenamed(ORD, "old_id")
