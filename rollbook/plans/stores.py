"""Helpers to open the visit log and user registry tables and run their standard loads."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook import captions
from rollbook.functions.text import format_template
from rollbook.operators.admission import prepare_valid_batches, prepare_valid_rows
from rollbook.operators.constraints import apply_defaults
from rollbook.operators.loading import Load, append_validated
from rollbook.operators.ordering import NumberedRows
from rollbook.session import run_concurrently
from rollbook.sources.feeds import read_feed, values
from rollbook.sources.tables import Location, Table
from rollbook.specs import ID, ORD, USERS, VISITS

LOAD_TIME = datetime(2025, 4, 1, tzinfo=timezone.utc)
"""Default ``now`` for jobs that timestamp rows, fixed for reproducibility. Pass ``None`` to use the current time."""


def open_visit_log(location: Location, data_dir: str) -> Table:
    """Open the visit log at ``location``, creating it from ``stored_visits`` if it does not exist."""
    return location.create(
        VISITS, initial=read_feed(location.spark, data_dir, "stored_visits")
    )


def open_seeded_visit_log(location: Location, now: datetime | None = None) -> Table:
    """Open the visit log at ``location``, creating it with a single seed row if it does not exist."""
    seed_row = values(
        location.spark, [(captions.INITIAL_VISIT_MESSAGE,)], "message string"
    ).withColumnRenamed(ORD, ID)
    return location.create(VISITS, initial=apply_defaults(seed_row, VISITS, now))


def open_registry(location: Location, data_dir: str) -> Table:
    """Open the user registry at ``location``, creating it from ``stored_users`` if it does not exist."""
    return location.create(
        USERS, initial=read_feed(location.spark, data_dir, "stored_users")
    )


def runs_to_visits(runs: DataFrame) -> DataFrame:
    """Map each client run to a visit. A null host produces a null message, which is rejected on load."""
    return runs.select(
        ORD,
        format_template(captions.VISIT_MESSAGE).alias("message"),
        F.col("received_at").alias("created_at"),
    )


def prepare_visits(runs: DataFrame) -> NumberedRows:
    """Prepare one visit per client run for loading, deduplicating by run rather than by message."""
    return prepare_valid_rows(runs_to_visits(runs), VISITS)


def register_users(registry: Table, offers: DataFrame) -> Load:
    """Load each batch of offers atomically, skipping emails that are already registered."""
    return append_validated(
        registry, prepare_valid_batches(offers, USERS), skip_conflicts=True
    )


def prepare_user_load(location: Location, data_dir: str) -> tuple[Table, NumberedRows]:
    """Open the registry while concurrently validating and numbering the input offers."""
    offers = read_feed(location.spark, data_dir, "user_offers")
    registry, valid_offers = run_concurrently(
        location.spark,
        lambda: open_registry(location, data_dir),
        lambda: prepare_valid_batches(offers, USERS),
    )
    return registry, valid_offers


def load_registry(location: Location, data_dir: str) -> Load:
    """Load the input offers into the registry at ``location``, with the semantics of :func:`register_users`."""
    return append_validated(*prepare_user_load(location, data_dir), skip_conflicts=True)
