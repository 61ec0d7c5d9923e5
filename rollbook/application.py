"""High-level operations on one storage location: startup, visit logging, user registration and publishing."""

from __future__ import annotations

import socket
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from rollbook import captions
from rollbook.operators.loading import Load, insert
from rollbook.plans.reports import user_site
from rollbook.plans.stores import open_seeded_visit_log, register_users
from rollbook.plans.visit_log import build_visit_summary, format_visit
from rollbook.sources.feeds import read_feed, values
from rollbook.sources.site import Site
from rollbook.sources.tables import Location
from rollbook.specs import USERS


@dataclass(frozen=True)
class Settings:
    """Paths to the input tables and the application's own table storage."""

    data_dir: str
    location: str


def start(spark: SparkSession, settings: Settings) -> Load:
    """Create the visit log and user registry if missing, then load the ``user_offers`` feed. Idempotent.

    All application state is persisted at the location, so no shutdown step is needed.
    """
    location = Location(spark, settings.location)
    open_seeded_visit_log(location)
    return register_users(
        location.create(USERS), read_feed(spark, settings.data_dir, "user_offers")
    )


def log_visit(
    location: Location, host: str | None = None, now: datetime | None = None
) -> list[str]:
    """Log a visit from ``host`` (default: this machine) and return its receipt and the log's summary lines."""
    visits = open_seeded_visit_log(location, now)
    message = captions.VISIT_MESSAGE.format(
        host=socket.gethostname() if host is None else host
    )
    load = insert(
        visits, values(location.spark, [(message,)], "message string"), now=now
    )
    visits.compact()
    receipt = load.rows.select(format_visit(captions.VISIT_RECEIPT)).first()[0]
    return [
        receipt,
        *(line for _, line in sorted(build_visit_summary(visits).collect())),
    ]


def add_users(
    location: Location,
    users: Iterable[tuple[str, str, int | None]],
    now: datetime | None = None,
) -> Load:
    """Register users from (name, email, age) tuples in one transaction, skipping emails that already exist."""
    users_df = values(
        location.spark, users, "full_name string, email string, age bigint"
    )
    load = insert(location.create(USERS), users_df, skip_conflicts=True, now=now)
    load.table.compact()
    return load


def publish_users(location: Location) -> Site:
    """Sync the HTML pages under ``site`` with the user registry."""
    registry = location.open(USERS.name)
    site = user_site(location)
    site.follow(registry)
    return site
