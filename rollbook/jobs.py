"""Registry of jobs by name, for the CLI and schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from rollbook.plans import (
    activity,
    audits,
    database,
    durability,
    estimates,
    feed_checks,
    identity,
    imports,
    registry,
    reports,
    resends,
    visit_log,
)
from rollbook.streaming import users, visits

JOB_MODULES = (
    visit_log,
    registry,
    reports,
    durability,
    imports,
    database,
    feed_checks,
    resends,
    audits,
    identity,
    activity,
    estimates,
    visits,
    users,
)

# Maps each streaming job name to its function and input feeds.
CONTINUOUS_JOBS = {
    "visit_log": (visits.follow_visit_log, ["visit_runs"]),
    "latest_visits": (visits.follow_latest_visits, ["stored_visits"]),
    "hourly_visits": (visits.follow_hourly_visits, ["visit_runs"]),
    "restart_bursts": (visits.follow_restart_bursts, ["visit_runs"]),
    "user_registry": (users.follow_user_registry, ["user_offers"]),
    "user_pages": (users.follow_user_pages, ["stored_users"]),
    "batch_status": (users.follow_batch_status, ["user_offers", "load_batches"]),
}


def discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``module`` whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = {
    name: job for module in JOB_MODULES for name, job in discover_jobs(module).items()
}
