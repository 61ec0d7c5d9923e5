"""Strict parsing of raw CSV lines.

Spark's CSV reader repairs stray and unclosed quotes, which would let corrupt values into a table.
This parser flags any line that does not follow the RFC 4180 grammar as malformed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.specs import ORD

# A field is either fully quoted, with inner quotes doubled, or contains no commas or quotes.
# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,"]*+)'


def drop_headers(lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Drop each file's header, the line with the lowest ``ord``."""
    return lines.join(
        lines.groupBy(file_col).agg(F.min(ORD).alias(ORD)).select(ORD), ORD, "left_anti"
    )


def parse_csv_lines(
    lines: DataFrame, columns: Sequence[str], line_col: str = "line"
) -> DataFrame:
    """Add ``malformed`` and one string column per field. Values are not trimmed; unquoted empty fields are null."""
    line_pattern = r"\A" + ",".join([_FIELD_PATTERN] * len(columns)) + r"\z"
    parsed = lines.withColumns(
        {
            "malformed": ~F.coalesce(F.col(line_col).rlike(line_pattern), F.lit(False)),
            **{
                column: F.regexp_extract(line_col, line_pattern, index)
                for index, column in enumerate(columns, 1)
            },
        }
    )
    unquoted_cols = {}
    for column in columns:
        raw = F.col(column)
        unescaped = F.replace(
            raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"')
        )
        unquoted_cols[column] = F.when(raw.startswith('"'), unescaped).when(
            raw != "", raw
        )
    return parsed.withColumns(unquoted_cols)
