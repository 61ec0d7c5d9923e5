"""Literals and identifiers for use in expressions."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Sequence[Any], element_type: str) -> Column:
    """Build an array literal. Unlike ``lit``, this sends the values to the JVM in one call regardless of length."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def quoted(column: str) -> str:
    """Backtick-quote a column name for use in a Spark SQL expression."""
    return "`" + column.replace("`", "``") + "`"
