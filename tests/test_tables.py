"""Tests for table creation, commits, reopening and compaction."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from rollbook import (
    CommitConflict,
    Location,
    Table,
    TableExists,
    TableNotFound,
    register_views,
)
from rollbook.operators.reconcile import checksum
from rollbook.session import run_concurrently, materialize, get_checkpoint_dir
from rollbook.sources import keyed
from rollbook.sources.files import Folder
from rollbook.specs import CONTACTS, NOTES, USERS
from tests.support import assert_rows_equal, make_df, collect_tuples


def make_notes_df(spark, *ids):
    return make_df(
        spark, [(id_, f"note {id_}") for id_ in ids], "id bigint, text string"
    ).coalesce(1)


def collect_sorted_ids(df):
    return sorted(id_ for (id_,) in collect_tuples(df.select("id")))


def test_create_keeps_existing_rows_and_writes_initial_rows_once(spark, home):
    home.create(NOTES, initial=make_notes_df(spark, 1))
    assert collect_sorted_ids(
        home.create(NOTES, initial=make_notes_df(spark, 1, 2)).read()
    ) == [1]
    with pytest.raises(TableExists):
        home.create(NOTES, exist_ok=False)


def test_open_missing_table_raises_without_creating_it(home):
    with pytest.raises(TableNotFound, match="no table at"):
        home.open("notes")
    assert home.table_names() == []
    assert not Path(home.path).exists()


def test_empty_table_reopens_with_same_spec_and_schema(spark, home):
    reopened = Table.open(spark.newSession(), home.create(USERS).path)
    assert reopened.spec == USERS
    assert reopened.read().dtypes == [
        (field.name, field.type) for field in USERS.all_fields
    ]
    assert reopened.read().count() == 0


def test_location_path_supports_spaces_and_non_ascii_characters(spark, tmp_path):
    Location(spark, tmp_path / "мои данные").create(
        NOTES, initial=make_notes_df(spark, 1)
    )
    home = Location(spark, tmp_path / "мои данные")
    assert home.table_names() == ["notes"]
    assert collect_sorted_ids(home.open("notes").read()) == [1]


def test_staged_rows_stay_invisible_until_committed(spark, home):
    notes = home.create(NOTES)
    part = notes.stage(make_notes_df(spark, 1, 2))
    assert collect_sorted_ids(home.open("notes").read()) == []
    assert notes.unused_folders() == [f"{notes.path}/{part.folder}"]
    notes.commit([part])
    assert collect_sorted_ids(home.open("notes").read()) == [1, 2]
    assert notes.unused_folders() == []


def test_failed_write_leaves_table_unchanged(spark, home):
    notes = home.create(NOTES, initial=make_notes_df(spark, 1))
    failing_df = spark.range(2, 100, numPartitions=4).selectExpr(
        "id", "if(id = 99, raise_error('lost'), 'x') AS text"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        notes.append(failing_df)
    assert collect_sorted_ids(home.open("notes").read()) == [1]


def test_exactly_one_concurrent_commit_from_same_snapshot_succeeds(spark, home):
    home.create(NOTES)

    def try_commit(table, writer_id):
        try:
            table.commit(progress={"writer": writer_id})
        except CommitConflict:
            return False
        return True

    outcomes = run_concurrently(
        spark,
        *(partial(try_commit, home.open("notes"), writer_id) for writer_id in range(8)),
    )
    assert sum(outcomes) == 1
    assert home.open("notes").state.progress == {"writer": outcomes.index(True)}


def test_reader_keeps_snapshot_until_refresh(spark, home):
    reader = home.create(NOTES, initial=make_notes_df(spark, 1))
    home.open("notes").replace(make_notes_df(spark, 2))
    home.open("notes").append(make_notes_df(spark, 3))
    assert collect_sorted_ids(reader.read()) == [1]
    reader.refresh()
    assert collect_sorted_ids(reader.read()) == [2, 3]


def test_open_finds_latest_commit_with_few_existence_checks(home):
    notes = home.create(NOTES)
    for version in range(1, 41):
        notes.commit(ids_drawn=1)
        with patch.object(
            Folder, "exists", autospec=True, side_effect=Folder.exists
        ) as exists_spy:
            assert home.open("notes").last_id == version
        assert exists_spy.call_count <= 11


def test_read_tail_returns_highest_ids_and_prunes_other_parts(spark, home):
    notes = home.create(NOTES)
    for ids in ([1, 2, 3], [10, 100], range(50, 60)):
        notes.append(make_notes_df(spark, *ids))
    all_ids = collect_sorted_ids(notes.read())
    for count in (1, 3, 11, 12, 20):
        assert collect_sorted_ids(notes.read_tail(count))[-count:] == all_ids[-count:]
    assert collect_sorted_ids(notes.read_tail(3)) == [57, 58, 59, 100]
    assert len(notes.read_tail(3).inputFiles()) == 2


def test_compaction_merges_small_parts_and_preserves_rows_and_metadata(spark, home):
    notes = home.create(NOTES, initial=make_notes_df(spark, *range(1, 11)))
    for id_ in (11, 12, 13):
        notes.append(make_notes_df(spark, id_), progress={"last": id_})
    before = notes.state
    notes.compact(max_parts=3)
    after = home.open("notes").state
    assert [part.rows for part in after.parts] == [10, 3]
    assert (after.parts[0], after.last_id, after.edits, after.progress) == (
        before.parts[0],
        13,
        0,
        {"last": 13},
    )
    assert collect_sorted_ids(notes.read()) == list(range(1, 14))


def test_keyed_table_keeps_latest_row_per_key_after_compaction(
    spark, home, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_PARTS", 2)
    schema = "key string, value int"
    table = keyed.KeyedTable.create(home, "latest", schema, ["key"])
    table.upsert(make_df(spark, [("a", 1), ("b", 1), ("c", 1)], schema))
    table.upsert(
        make_df(
            spark,
            [("a", None, False), ("b", 1, True)],
            f"{schema}, {keyed.TOMBSTONE} boolean",
        )
    )
    assert_rows_equal(table.read(), [("a", None), ("c", 1)])
    table.upsert(make_df(spark, [("c", 3)], schema))
    assert_rows_equal(table.read(), [("a", None), ("c", 3)])
    assert table.table.row_count == 3


def test_tables_can_be_queried_with_sql(spark, home):
    session = spark.newSession()
    home.create(NOTES, initial=make_notes_df(spark, 1, 2))
    home.create(CONTACTS)
    counts = keyed.KeyedTable.create(home, "counts", "key string, value int", ["key"])
    for value in (1, 2):
        counts.upsert(make_df(spark, [("a", value)], "key string, value int"))
    register_views(Location(session, home.path))
    assert_rows_equal(session.sql("SELECT * FROM counts"), [("a", 2)])
    assert_rows_equal(
        session.sql("SELECT text FROM notes ORDER BY id DESC LIMIT 1"), [("note 2",)]
    )
    assert_rows_equal(session.sql("SELECT count(*) FROM contacts"), [(0,)])


def test_checksum_ignores_row_order_but_not_nulls_or_duplicates(spark):
    def compute_checksum(*rows):
        return checksum(make_df(spark, rows, "a string, b string"))

    assert compute_checksum(("x", None), ("y", "z")) == compute_checksum(
        ("y", "z"), ("x", None)
    )
    assert (
        len(
            {
                compute_checksum(("x", None)),
                compute_checksum((None, "x")),
                compute_checksum(("x", "")),
                compute_checksum(("x", None), ("x", None)),
                compute_checksum(),
            }
        )
        == 5
    )


def test_temporary_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert get_checkpoint_dir(spark) == checkpoint_dir
    assert Location(spark).path.startswith(checkpoint_dir)
    assert materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
