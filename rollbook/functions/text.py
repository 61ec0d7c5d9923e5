"""String formatting, padding, normalization and escaping. Lengths are always in code points."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.times import format_timestamp

# The ampersand must come first to avoid double-escaping the other entities.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def format_template(pattern: str, **values: Column) -> Column:
    """Substitute each ``{name}`` in ``pattern`` from ``values``, falling back to the column of that name.

    Placeholders inside substituted values are not expanded. The result is null if any value is null.
    """
    parts = []
    for literal, name, format_spec, conversion in Formatter().parse(pattern):
        if format_spec or conversion:
            raise ValueError(
                f"Placeholder {name!r} has a format; pass a formatted column instead."
            )
        if literal:
            parts.append(F.lit(literal))
        if name is not None:
            parts.append(
                (values[name] if name in values else F.col(name)).cast("string")
            )
    return F.concat(*parts)


def format_as_text(column: str, type_name: str, null_text: str = "") -> Column:
    """Format a column of the given Spark type as report text, rendering nulls as ``null_text``."""
    text = (
        format_timestamp(column)
        if type_name == "timestamp"
        else F.col(column).cast("string")
    )
    return F.coalesce(text, F.lit(null_text))


def pad(text: Column, width: int, right_aligned: bool = False) -> Column:
    """Pad with spaces to ``width``. Unlike ``lpad`` and ``rpad``, this never truncates longer text."""
    pad_func = F.lpad if right_aligned else F.rpad
    return pad_func(text, F.greatest(F.length(text), F.lit(width)), " ")


def trim_excess_spaces(text: Column, max_length: int) -> Column:
    """Truncate text to ``max_length`` if the excess is only trailing spaces; otherwise leave it unchanged."""
    fits_after_trim = (F.octet_length(text) > max_length) & (
        F.length(F.rtrim(text)) <= max_length
    )
    return F.when(fits_after_trim, F.substring(text, 1, max_length)).otherwise(text)


def to_single_line(text: Column) -> Column:
    """Replace each tab, carriage return and line feed with a space."""
    for character in "\t\r\n":
        text = F.replace(text, F.lit(character), F.lit(" "))
    return text


def fold(text: Column | str) -> Column:
    """Trim spaces and lowercase using Unicode's default case mapping, regardless of the JVM locale."""
    return F.collate(F.lower(F.collate(F.trim(text), "UNICODE")), "UTF8_BINARY")


def html_escape(text: Column) -> Column:
    """Escape text for use in an HTML element or a quoted attribute."""
    for character, entity in HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def sql_literal(column: str, type_name: str = "string") -> Column:
    """Format a column of the given Spark type as a standard SQL literal. Backslashes are not escaped."""
    if type_name in ("tinyint", "smallint", "int", "bigint", "boolean"):
        return format_as_text(column, type_name, "NULL")
    text = (
        format_timestamp(column)
        if type_name == "timestamp"
        else F.col(column).cast("string")
    )
    quote = F.lit("'")
    return F.coalesce(
        F.concat(quote, F.replace(text, quote, F.lit("''")), quote), F.lit("NULL")
    )
