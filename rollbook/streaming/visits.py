"""Streaming jobs over client runs and the visit log.

Runs are delivered at least once and may arrive weeks late. To avoid dropping or double-counting
any, these jobs deduplicate without a watermark and keep every run's ``ord`` in state.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.captions import LATEST_VISITS_LIMIT
from rollbook.functions.times import (
    MICROS_PER_SECOND,
    to_epoch_hour,
    from_epoch_hour,
    micros_between,
)
from rollbook.operators.bursts import explode_span_days, merge_spans
from rollbook.operators.constraints import filter_valid_rows
from rollbook.operators.loading import append_validated
from rollbook.operators.ordering import POSITION, top_k_by_key, number_rows
from rollbook.plans.stores import open_visit_log, runs_to_visits
from rollbook.sources.feeds import deduplicate_feed
from rollbook.sources.keyed import TOMBSTONE, KeyedTable
from rollbook.sources.tables import Location
from rollbook.specs import ID, ORD, VISITS, Field, TableSpec
from rollbook.streaming.backfill import backfill
from rollbook.streaming.runner import MicroBatch, cached, start_stream, start_upserts

LATE_AFTER_MICROS = 10 * 60 * MICROS_PER_SECOND
BURST_GAP_MICROS = 60 * MICROS_PER_SECOND
BURST_MIN_RUNS = 3

LATEST_VISITS_SPEC = TableSpec(
    "latest_visits",
    (Field(POSITION, "bigint"), *VISITS.all_fields, Field("total_rows", "bigint")),
    serial=False,
)


def follow_visit_log(
    runs: DataFrame, location: Location, trigger: Mapping | None = None
) -> StreamingQuery:
    """Append each client run to the visit log exactly once. IDs increase by micro-batch, then by ``ord``.

    Runs with a null host are rejected and counted in the query progress metric ``runs.refused``.
    """
    visit_log = location.create(VISITS)

    def append_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            append_validated(
                visit_log, number_rows(batch_df, ORD), progress=batch.receipt
            )

    valid_df = filter_valid_rows(
        runs_to_visits(
            runs.observe("runs", F.count_if(F.isnull("host")).alias("refused"))
        ),
        VISITS,
    )
    return start_stream(
        deduplicate_feed(valid_df), "runs", visit_log, append_batch, trigger=trigger
    )


def stream_visit_log(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the client runs into the visit log and return the appended visits."""
    warehouse = Location(spark, location)
    last_existing_id = open_visit_log(warehouse, data_dir).last_id
    backfill(follow_visit_log, warehouse, data_dir, ["visit_runs"])
    return (
        warehouse.open(VISITS.name)
        .read_from(last_existing_id + 1)
        .select(ORD, *VISITS.columns)
    )


def follow_latest_visits(
    visits: DataFrame, location: Location, trigger: Mapping | None = None
) -> StreamingQuery:
    """Maintain the highest-ID visits and the total row count in ``latest_visits``, reading each visit once."""
    latest_table = location.create(LATEST_VISITS_SPEC)

    def update_latest(batch: MicroBatch) -> None:
        total_rows = (
            latest_table.state.progress.get("total_rows", 0) + batch.rows.count()
        )
        latest_df = top_k_by_key(
            latest_table.read(*VISITS.columns).unionByName(batch.rows),
            ID,
            LATEST_VISITS_LIMIT,
        )
        latest_table.replace(
            latest_df.withColumn("total_rows", F.lit(total_rows)),
            {"total_rows": total_rows, **batch.receipt},
        )

    return start_stream(visits, "visits", latest_table, update_latest, trigger=trigger)


def stream_latest_visits(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the stored visits and return the latest ones with the total row count."""
    warehouse = Location(spark, location)
    backfill(follow_latest_visits, warehouse, data_dir, ["stored_visits"])
    return warehouse.open(LATEST_VISITS_SPEC.name).read()


def hourly_visits(location: Location) -> KeyedTable:
    """Return the sink table for :func:`follow_hourly_visits`."""
    schema = "hour_start timestamp, visits bigint, late_visits bigint"
    return KeyedTable.create(location, "hourly_visits", schema, ["hour_start"])


def follow_hourly_visits(
    runs: DataFrame, location: Location, trigger: Mapping | None = None
) -> StreamingQuery:
    """Count runs per UTC hour by start time, falling back to arrival time. Late runs update past hours."""
    bucketed_runs = runs.filter("host IS NOT NULL").select(
        ORD,
        from_epoch_hour(to_epoch_hour(F.coalesce("started_at", "received_at"))).alias(
            "hour_start"
        ),
        (micros_between("started_at", "received_at") > LATE_AFTER_MICROS).alias("late"),
    )
    counts = (
        deduplicate_feed(bucketed_runs)
        .groupBy("hour_start")
        .agg(F.count("*").alias("visits"), F.count_if("late").alias("late_visits"))
    )
    return start_upserts(counts, "runs", hourly_visits(location), trigger)


def stream_hourly_visits(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the client runs and return hourly counts of all visits and of those over ten minutes late."""
    warehouse = Location(spark, location)
    backfill(follow_hourly_visits, warehouse, data_dir, ["visit_runs"])
    return hourly_visits(warehouse).read()


def run_bursts(location: Location) -> KeyedTable:
    """Return the sink table for :func:`follow_restart_bursts`. It includes short bursts, which may still grow."""
    schema = "host string, first_start timestamp, last_start timestamp, runs bigint"
    return KeyedTable.create(location, "run_bursts", schema, ["host", "first_start"])


def follow_restart_bursts(
    runs: DataFrame, location: Location, trigger: Mapping | None = None
) -> StreamingQuery:
    """Sessionize each host's runs into bursts with at most one minute between consecutive starts.

    A late run may extend a burst or merge two. Spark's session windows cannot update emitted
    results, so each micro-batch is merged with the stored bursts for the affected hosts and days.
    """
    bursts = run_bursts(location)

    def upsert_batch(batch: MicroBatch) -> None:
        with cached(batch.rows.drop(ORD)) as new_spans, cached(
            _read_candidate_bursts(bursts, new_spans)
        ) as existing_spans:
            bursts.upsert(
                _compute_burst_changes(existing_spans, new_spans), batch.receipt
            )

    run_starts = runs.dropna(subset=["host", "started_at"]).selectExpr(
        ORD, "host", "unix_micros(started_at) AS first"
    )
    spans = deduplicate_feed(run_starts).selectExpr("*", "first AS last", "1L AS runs")
    return start_stream(spans, "runs", bursts.table, upsert_batch, trigger=trigger)


def _read_candidate_bursts(bursts: KeyedTable, new_spans: DataFrame) -> DataFrame:
    """Read the stored bursts for the hosts and days affected by ``new_spans`` and return them as spans."""
    span_columns = {
        "first": F.unix_micros("first_start"),
        "last": F.unix_micros("last_start"),
    }
    affected_days = new_spans.select(
        "host", explode_span_days(BURST_GAP_MICROS).alias("day")
    ).distinct()

    def filter_affected(stored_df: DataFrame) -> DataFrame:
        bursts_by_day = stored_df.withColumns(span_columns).withColumn(
            "day", explode_span_days()
        )
        return bursts_by_day.join(affected_days, ["host", "day"], "left_semi")

    return (
        bursts.read(filter_affected)
        .withColumns(span_columns)
        .select(*new_spans.columns)
    )


def _compute_burst_changes(
    existing_spans: DataFrame, new_spans: DataFrame
) -> DataFrame:
    """Return the bursts created or extended by ``new_spans``, plus tombstones for existing bursts merged into them."""
    merged_spans = merge_spans(
        existing_spans.union(new_spans), "host", BURST_GAP_MICROS
    )
    # Bursts only grow: the same key and run count means no change, and a key that disappears was merged into another.
    return (
        existing_spans.withColumn(TOMBSTONE, F.lit(True))
        .union(merged_spans.withColumn(TOMBSTONE, F.lit(False)))
        .groupBy("host", F.timestamp_micros("first").alias("first_start"))
        .agg(
            F.timestamp_micros(F.max("last")).alias("last_start"),
            F.max("runs").alias("runs"),
            F.bool_and(TOMBSTONE).alias(TOMBSTONE),
            F.expr("count(*) = 1 OR min(runs) < max(runs) AS changed"),
        )
        .filter("changed")
    )


def stream_restart_bursts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the client runs and return bursts of three or more runs, which indicate a restart loop."""
    warehouse = Location(spark, location)
    backfill(follow_restart_bursts, warehouse, data_dir, ["visit_runs"])
    return run_bursts(warehouse).read().filter(F.col("runs") >= BURST_MIN_RUNS)
