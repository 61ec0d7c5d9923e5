"""Tests for the output files written by reports and exports."""

import sqlite3
from contextlib import closing
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from rollbook import Location, insert, values
from rollbook.operators.pages import PageLayout
from rollbook.plans import reports
from rollbook.plans.durability import archive_visits_by_day
from rollbook.plans.feed_checks import batch_verdicts
from rollbook.plans.imports import (
    merge_registries,
    migrate_contacts_to_registry,
    restore_visits_skip_ids,
)
from rollbook.plans.registry import user_load_with_quarantine
from rollbook.plans.visit_log import visit_log_append
from rollbook.sources import exports
from rollbook.sources.keyed import KeyedTable
from rollbook.sources.site import Site
from rollbook.specs import NOTES
from tests import row_by_row
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    read_part_files,
    make_df,
    physical_plan,
    collect_tuples,
    write_tables,
)

LAYOUT = PageLayout("Notes", {"id": "No.", "text": "Text"}, rows_per_page=3)


def snapshot_pages(path):
    """Return each page's text and modification time, so that rewrites can be detected."""
    return [
        (file.read_bytes().decode(), file.stat().st_mtime_ns)
        for file in sorted(Path(path).glob("pages/*/*"))
    ]


def add_notes(table, count):
    insert(table, values(table.spark, [("<note>",)] * count, "text string"))


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize(
    ("job", "folder"),
    [
        (reports.user_registry_text_report, "user_report/version-1"),
        (reports.visit_log_text_export, "visit_lines/version-1"),
        (reports.contacts_aligned_dump, "contact_dump/version-1"),
        (reports.notes_insert_script, "notes_script/version-1"),
    ],
)
def test_text_exports_preserve_line_order(spark, awkward, home, job, folder):
    result_df = job(spark, awkward.path, home.path)
    assert "Exchange" not in physical_plan(result_df), "the lines are computed once"
    lines = [row[-1] for row in sorted(collect_tuples(result_df))]
    assert read_part_files(home.child(folder)) == "".join(f"{line}\n" for line in lines)


def test_insert_script_restores_notes_in_sqlite(spark, awkward, home):
    reports.notes_insert_script(spark, awkward.path, home.path)
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.execute("CREATE TABLE notes (id INTEGER PRIMARY KEY, text TEXT)")
        connection.executescript(read_part_files(home.child("notes_script/version-1")))
        restored_rows = connection.execute(
            "SELECT text FROM notes ORDER BY id"
        ).fetchall()
    assert restored_rows == [(note.text,) for note in awkward.arrivals("note_entries")]


def test_listing_is_sorted_by_id_across_part_files(spark, awkward, home):
    reports.user_listing_export(spark, awkward.path, home.path)
    files = sorted(Path(home.child("user_listing/version-1")).glob("part-*"))
    assert len(files) > 1
    ids = [id_ for file in files for id_ in pq.read_table(file)["id"].to_pylist()]
    assert ids == sorted(user.id for user in awkward.rows("stored_users"))


def test_listing_supports_more_files_than_max_tasks(spark, awkward, home, monkeypatch):
    monkeypatch.setattr(exports, "MAX_TASKS", 2)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", 1)
    listing_df = reports.user_listing_export(session, awkward.path, home.path).select(
        "position", "id"
    )
    assert_rows_equal(
        listing_df,
        enumerate(sorted(user.id for user in awkward.rows("stored_users")), 1),
    )


@pytest.mark.parametrize(
    "job",
    [
        reports.user_listing_export,
        reports.visit_log_text_export,
        reports.contacts_aligned_dump,
        reports.notes_insert_script,
    ],
)
def test_export_rerun_writes_new_version(spark, awkward, home, job):
    first_run_rows = collect_tuples(job(spark, awkward.path, home.path))
    assert_rows_equal(job(spark, awkward.path, home.path), first_run_rows)
    assert sorted(folder.name for folder in Path(home.path).glob("*/*")) == [
        "version-1",
        "version-2",
    ]


@pytest.mark.parametrize(
    ("job", "table", "key"),
    [
        (batch_verdicts, "load_log", ["batch_id"]),
        (merge_registries, "user_id_map", ["origin", "old_id"]),
    ],
)
def test_rerun_keeps_one_row_per_key(spark, awkward, home, job, table, key):
    expected_keys = set(collect_tuples(job(spark, awkward.path, home.path).select(key)))
    job(spark, awkward.path, home.path)
    assert_rows_equal(home.open(table).read(*key), expected_keys)


def test_archive_adds_new_visits_and_daily_partitions_are_readable(
    spark, awkward, home, tmp_path
):
    visits = [
        (visit.id, visit.message, visit.created_at)
        for visit in awkward.rows("stored_visits")
    ]
    archive_visits_by_day(
        spark,
        write_tables(tmp_path / "earlier", stored_visits=visits[:30]).path,
        home.path,
        runs=1,
    )
    archive_visits_by_day(spark, awkward.path, home.path, runs=1)
    for day in {created_at.date() for _, _, created_at in visits}:
        partition_df = spark.read.parquet(home.child(f"visit_archive/visit_day={day}"))
        assert_rows_equal(
            partition_df, [visit for visit in visits if visit[2].date() == day]
        )


def test_pages_are_complete_documents_with_headings_version_and_host(
    spark, awkward, home, monkeypatch
):
    monkeypatch.setenv("APP_VERSION", "v<2>")
    bodies = [
        body
        for *_, body in sorted(
            collect_tuples(reports.user_pages_escaped(spark, awkward.path, home.path))
        )
    ]
    documents = [document for document, _ in snapshot_pages(home.child("site"))]
    assert len(documents) == len(bodies) > 1
    for document, body in zip(documents, bodies):
        header, footer = document.split(body)
        assert header.startswith("<!DOCTYPE html>")
        assert (
            "<th>id</th><th>ФИО</th><th>Email</th><th>Возраст</th><th>Создан</th>"
            in header
        )
        assert f"App version: v&lt;2&gt; · host: {LAYOUT.host}" in footer
        assert footer.endswith("</html>\n")


def test_append_rewrites_only_last_existing_page(spark, tmp_path):
    home = Location(spark, tmp_path / "мои страницы")
    notes = home.create(NOTES)
    site = Site(spark, home.child("site"), LAYOUT)
    add_notes(notes, 7)
    site.follow(notes)
    pages_before = snapshot_pages(home.child("site"))

    add_notes(notes, 4)
    notes.compact(max_parts=1)
    with patch.object(
        KeyedTable, "upsert", autospec=True, side_effect=KeyedTable.upsert
    ) as upsert_spy:
        site.follow(notes)
    assert "Join" not in physical_plan(
        upsert_spy.call_args.args[1]
    ), "no body is shuffled to meet its old digest"
    pages_after = snapshot_pages(home.child("site"))
    assert pages_after[:2] == pages_before[:2]
    assert_rows_equal(
        site.index().select("page_no", "action"),
        enumerate(["kept", "kept", "rewritten", "new"], 1),
    )

    site.follow(notes)
    assert snapshot_pages(home.child("site")) == pages_after
    Site(spark, home.child("full"), LAYOUT).publish(notes.read())
    assert [text for text, _ in snapshot_pages(home.child("full"))] == [
        text for text, _ in pages_after
    ]


def test_out_of_order_insert_rewrites_affected_and_later_pages(spark, home):
    notes = home.create(
        NOTES,
        initial=make_df(
            spark, [(10 * n, "note") for n in range(9)], "id bigint, text string"
        ),
    )
    site = Site(spark, home.child("site"), LAYOUT)
    site.follow(notes)
    notes.append(make_df(spark, [(35, "restored")], "id bigint, text string"))
    site.follow(notes)
    assert_rows_equal(
        site.index().select("page_no", "action"),
        enumerate(["kept", "rewritten", "rewritten", "new"], 1),
    )


def test_invalid_offers_are_quarantined_once_unchanged_with_rule_violations(
    spark, awkward, home
):
    user_load_with_quarantine(spark, awkward.path, home.path)
    assert user_load_with_quarantine(spark, awkward.path, home.path).count() == 0

    quarantined_df = home.open("quarantined_offers").read()
    invalid_offers = [
        o
        for o in awkward.arrivals("user_offers")
        if not row_by_row.is_valid_user(o.full_name, o.email, o.age)
    ]
    assert_rows_equal(
        quarantined_df.drop("broken_rules"),
        [tuple(vars(offer).values()) for offer in invalid_offers],
    )
    violated_rules_df = quarantined_df.selectExpr(
        "explode_outer(broken_rules.rule)"
    ).distinct()
    assert_rows_equal(
        violated_rules_df, [("required",), ("too_long",), ("out_of_range",)]
    )


def test_invalid_contacts_are_quarantined(spark, awkward, home):
    migrate_contacts_to_registry(spark, awkward.path, home.path)
    invalid_contacts = [
        c
        for c in awkward.rows("contact_entries")
        if not row_by_row.is_valid_user(c.name, c.email, None)
    ]
    assert_rows_equal(
        home.open("quarantined_contacts").read("ord"),
        [(contact.ord,) for contact in invalid_contacts],
    )


def test_backup_rows_with_nulls_are_quarantined(spark, awkward, home):
    restore_visits_skip_ids(spark, awkward.path, home.path)
    null_rows_sql = "SELECT DISTINCT * FROM visit_backup WHERE message IS NULL OR created_at IS NULL"
    assert_matches_sql(
        home.open("quarantined_backup").read().drop("broken_rules"),
        awkward,
        null_rows_sql,
    )


def test_visit_log_append_stores_rejected_runs_and_logs_latest_visits(
    spark, awkward, home, caplog
):
    caplog.set_level("INFO", "rollbook.plans.visit_log")
    visit_log_append(spark, awkward.path, home.path)
    rejected_runs_sql = "SELECT DISTINCT * FROM visit_runs WHERE host IS NULL"
    assert_matches_sql(home.open("refused_runs").read(), awkward, rejected_runs_sql)

    ids = sorted(
        (id_ for (id_,) in collect_tuples(home.open("visits").read("id"))), reverse=True
    )
    total_line, _, *visit_lines = (
        record.getMessage()
        for record in caplog.records
        if record.name == "rollbook.plans.visit_log"
    )
    assert total_line.endswith(f": {len(ids)}")
    assert [line.split()[0] for line in visit_lines] == [f"#{id_}" for id_ in ids[:5]]
