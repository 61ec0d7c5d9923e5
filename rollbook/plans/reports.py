"""Full-table reports and exports as text, HTML pages, sorted files and SQL.

Each export run writes a new ``version-<n>`` directory under the export's name.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import captions
from rollbook.operators.admission import prepare_valid_batches
from rollbook.operators.layout import (
    ColumnFormat,
    render_aligned_table,
    format_fixed_width,
    render_report_lines,
    format_header,
    build_insert_statements,
)
from rollbook.operators.loading import assign_ids, append_validated
from rollbook.operators.ordering import POSITION, NumberedRows, chunk_rows, number_rows
from rollbook.operators.pages import PageLayout
from rollbook.plans.stores import load_registry, open_registry
from rollbook.plans.visit_log import format_visit
from rollbook.session import run_concurrently
from rollbook.sources.exports import read_in_file_order, write_lines, write_sorted
from rollbook.sources.feeds import read_feed
from rollbook.sources.site import Site
from rollbook.sources.tables import Location, Table
from rollbook.specs import CONTACTS, ID, NOTES, ORD, USERS

log = logging.getLogger(__name__)


def user_site(location: Location, **layout) -> Site:
    """Return the site of user pages at ``location``. ``layout`` overrides :class:`PageLayout` settings."""
    page_layout = PageLayout(
        captions.USER_PAGE_TITLE,
        captions.USER_PAGE_HEADINGS,
        captions.USER_PAGE_LANGUAGE,
        **layout,
    )
    return Site(location.spark, location.child("site"), page_layout)


def build_user_report_lines(
    users: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Render ``users`` in ID order as fixed-width (``line_no``, ``line``) rows. Totals match the listed rows."""
    column_formats = [
        ColumnFormat(*format_args)
        for format_args in captions.USER_REPORT_COLUMN_FORMATS
    ]
    listing = number_rows(users, ID, row_count)
    separator = captions.USER_REPORT_SEPARATOR
    header = [
        captions.USER_REPORT_HEADER.format(count=listing.count),
        separator,
        format_header(column_formats),
        separator,
    ]
    footer = [separator, captions.USER_REPORT_TOTAL.format(count=listing.count)]
    return render_report_lines(
        listing, format_fixed_width(users, column_formats), header, footer
    )


def write_user_report(location: Location, registry: Table) -> DataFrame:
    """Write the report for the current registry version to ``user_report/version-<n>`` and return its lines."""
    path = location.child(f"user_report/version-{registry.state.version}")
    lines = write_lines(
        build_user_report_lines(registry.read(), registry.row_count), path
    )
    log.info("Wrote the report of %d users to %s.", registry.row_count, path)
    return lines


def user_registry_text_report(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the offers, write the registry as a fixed-width report to ``user_report``, and return its lines."""
    storage = Location(spark, location)
    return write_user_report(storage, load_registry(storage, data_dir).table)


def user_registry_html_report(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the offers, publish the registry as HTML pages under ``site``, and return each page's rows.

    Values are not HTML-escaped, and a null age renders as 'None'. Use this only for trusted data;
    :func:`user_pages_escaped` produces pages that are safe to serve.
    """
    storage = Location(spark, location)
    site = user_site(storage, escape=False, null_text="None")
    site.follow(load_registry(storage, data_dir).table)
    return site.read().select("page_no", "row_count", "body")


def user_pages_escaped(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the stored users as HTML pages under ``site``, with all values HTML-escaped."""
    site = user_site(Location(spark, location))
    site.publish(read_feed(spark, data_dir, "stored_users"))
    return site.read().select("page_no", "row_count", "first_id", "last_id", "body")


def refresh_changed_pages(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the registry, load the offers, and republish only the pages that changed.

    Returns every page with the action taken by the incremental refresh.
    """
    storage = Location(spark, location)
    site = user_site(storage)
    _, validated = run_concurrently(
        spark,
        lambda: site.follow(open_registry(storage, data_dir)),
        lambda: prepare_valid_batches(read_feed(spark, data_dir, "user_offers"), USERS),
    )
    site.follow(
        append_validated(storage.open(USERS.name), validated, skip_conflicts=True).table
    )
    return site.index().select("page_no", "action", "row_count", "first_id", "last_id")


def user_listing_export(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    columns: tuple[str, ...] = ("full_name", "email", "age"),
) -> DataFrame:
    """Export the stored users' IDs and ``columns`` to ``user_listing``, globally sorted by ID across files.

    Returns the rows read back from the export, each with its position in file order.
    """
    users = read_feed(spark, data_dir, "stored_users").select(ID, *columns)
    path = Location(spark, location).next_version("user_listing")
    write_sorted(users, path, [ID])
    listing = read_in_file_order(spark, path, users.schema)
    log.info("Listed %d users in %s.", listing.count, path)
    return listing.rows


def visit_log_text_export(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export the full visit log to ``visit_lines`` in the client's output format, ordered by descending ID."""
    # Bitwise NOT reverses the ID sort order and, unlike negation, cannot overflow.
    visits = read_feed(spark, data_dir, "stored_visits").withColumn(
        "reversed_id", F.bitwise_not(ID)
    )
    lines = number_rows(visits, "reversed_id").rows.select(
        F.col(POSITION).alias("line_no"),
        ID,
        format_visit(captions.VISIT_LINE).alias("line"),
    )
    return write_lines(lines, Location(spark, location).next_version("visit_lines"))


def contacts_aligned_dump(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the contacts to ``contact_dump`` as an aligned table in SQL shell style and return the lines."""
    entries = read_feed(spark, data_dir, "contact_entries")
    numbered = number_rows(entries, ORD)
    contacts = NumberedRows(assign_ids(numbered.rows, 0), numbered.count)
    # The last ID is the widest, so column widths can be computed without numbering the entries again.
    lines = render_aligned_table(
        contacts,
        CONTACTS.columns,
        measured=entries.withColumn(ID, F.lit(numbered.count)),
    )
    return write_lines(lines, Location(spark, location).next_version("contact_dump"))


def notes_insert_script(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    rows_per_statement: int = 100,
) -> DataFrame:
    """Write the notes to ``notes_script`` as ``INSERT`` statements for seeding a new database."""
    notes = chunk_rows(
        read_feed(spark, data_dir, "note_entries"), ORD, rows_per_statement
    )
    statements = build_insert_statements(notes, NOTES.name, ["text"])
    return write_lines(
        statements,
        Location(spark, location).next_version("notes_script"),
        "statement_no",
        "statement",
    )
