"""Format numbered rows as text: report lines, aligned tables, HTML rows and insert statements.

Functions that return (``line_no``, ``line``) keep their partitions in line order, ready for
:func:`rollbook.sources.exports.write_lines`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rollbook.functions.literals import array_literal
from rollbook.functions.text import (
    format_as_text,
    html_escape,
    pad,
    to_single_line,
    sql_literal,
)
from rollbook.operators.ordering import POSITION, ChunkedRows, NumberedRows


@dataclass(frozen=True)
class ColumnFormat:
    """Fixed-width format of a column: minimum width, alignment and prefix."""

    column: str
    width: int
    right_aligned: bool = False
    before: str = ""


def format_header(formats: Sequence[ColumnFormat]) -> str:
    """Format the column names with the same layout as a data row."""
    return "".join(
        fmt.before
        + (
            fmt.column.rjust(fmt.width)
            if fmt.right_aligned
            else fmt.column.ljust(fmt.width)
        )
        for fmt in formats
    )


def format_fixed_width(
    df: DataFrame, formats: Sequence[ColumnFormat], null_text: str = ""
) -> Column:
    """Format each row as a fixed-width line. Values wider than their column are not truncated."""
    dtypes = dict(df.dtypes)
    return _concat_padded_cells(
        formats,
        [format_as_text(fmt.column, dtypes[fmt.column], null_text) for fmt in formats],
    )


def _concat_padded_cells(
    formats: Sequence[ColumnFormat], cells: Sequence[Column]
) -> Column:
    padded = [
        (F.lit(fmt.before), pad(cell, fmt.width, fmt.right_aligned))
        for fmt, cell in zip(formats, cells)
    ]
    return F.concat(*(expr for pair in padded for expr in pair))


def render_report_lines(
    numbered: NumberedRows,
    line: Column,
    header: Sequence[str],
    footer: Sequence[str] = (),
) -> DataFrame:
    """Return the ``header`` lines, one ``line`` per row, then the ``footer`` lines."""
    spark = numbered.rows.sparkSession

    def create_lines_df(lines: Sequence[str], offset: int) -> DataFrame:
        exploded_df = spark.range(0, 1, numPartitions=1).select(
            F.posexplode(array_literal(lines, "string"))
        )
        return exploded_df.selectExpr(f"pos + {offset + 1}L AS line_no", "col AS line")

    body_df = numbered.rows.select(F.expr(f"{POSITION} + {len(header)}"), line)
    return (
        create_lines_df(header, 0)
        .union(body_df)
        .union(create_lines_df(footer, len(header) + numbered.count))
    )


def render_aligned_table(
    numbered: NumberedRows, columns: Sequence[str], measured: DataFrame | None = None
) -> DataFrame:
    """Render a psql-style table, sizing each column to its longest cell and right-aligning numbers.

    Pass ``measured`` to compute the widths from a cheaper DataFrame with the same maximum cell lengths.
    """
    schema = numbered.rows.schema
    cells = [
        to_single_line(format_as_text(column, schema[column].dataType.simpleString()))
        for column in columns
    ]
    max_lengths = (
        (measured or numbered.rows)
        .agg(*(F.max(F.length(cell)) for cell in cells))
        .first()
    )
    formats = []
    for column, length in zip(columns, max_lengths):
        is_numeric = isinstance(schema[column].dataType, NumericType)
        formats.append(
            ColumnFormat(
                column,
                max(len(column), length or 0),
                is_numeric,
                before=" | " if formats else "",
            )
        )
    separator = "-+-".join("-" * fmt.width for fmt in formats)
    footer = "(1 row)" if numbered.count == 1 else f"({numbered.count} rows)"
    return render_report_lines(
        numbered,
        _concat_padded_cells(formats, cells),
        [format_header(formats), separator],
        [footer],
    )


def render_html_row(
    df: DataFrame, columns: Sequence[str], escape: bool = True, null_text: str = ""
) -> Column:
    """Render each row as a ``<tr>`` element with one ``<td>`` per column."""
    dtypes = dict(df.dtypes)
    cells = [format_as_text(column, dtypes[column], null_text) for column in columns]
    if escape:
        html_safe_types = ("int", "bigint", "timestamp")
        cells = [
            cell if dtypes[column] in html_safe_types else html_escape(cell)
            for column, cell in zip(columns, cells)
        ]
    return F.concat(
        F.lit("<tr><td>"), F.concat_ws("</td><td>", *cells), F.lit("</td></tr>")
    )


def concat_in_order(text: Column, separator: str = "") -> Column:
    """Return an aggregate that concatenates ``text`` in position order. Apply it per chunk to bound the string size."""
    return F.concat_ws(
        separator,
        F.sort_array(F.collect_list(F.struct(POSITION, text.alias("text"))))["text"],
    )


def build_insert_statements(
    chunks: ChunkedRows, table: str, columns: Sequence[str]
) -> DataFrame:
    """Build one ``INSERT`` per chunk, preserving row order. Return (statement_no, row_count, statement)."""
    dtypes = dict(chunks.rows.dtypes)
    literals = F.concat_ws(
        ",", *(sql_literal(column, dtypes[column]) for column in columns)
    )
    prefix = F.lit(f"INSERT INTO {table} ({', '.join(columns)}) VALUES (")
    statement = F.concat(prefix, concat_in_order(literals, "),("), F.lit(");"))
    return chunks.agg(F.count("*"), statement).toDF(
        "statement_no", "row_count", "statement"
    )
