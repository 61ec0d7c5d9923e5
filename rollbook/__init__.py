"""Rollbook: idempotent table loading with constraint enforcement and ordered reporting on Apache Spark."""

from rollbook.operators.constraints import ConstraintViolation
from rollbook.operators.loading import Load, insert, upsert
from rollbook.session import get_session
from rollbook.sources.feeds import values
from rollbook.sources.tables import (
    CommitConflict,
    Location,
    Table,
    TableExists,
    TableNotFound,
)
from rollbook.sources.views import register_views
from rollbook.specs import Field, TableSpec

__all__ = [
    "CommitConflict",
    "ConstraintViolation",
    "Field",
    "Load",
    "Location",
    "Table",
    "TableExists",
    "TableNotFound",
    "TableSpec",
    "get_session",
    "insert",
    "register_views",
    "upsert",
    "values",
]
