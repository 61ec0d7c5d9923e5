"""Check that loads follow relational INSERT semantics. All personal data is fictional."""

from dataclasses import replace
from datetime import datetime
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollbook import (
    CommitConflict,
    ConstraintViolation,
    Field,
    Location,
    TableSpec,
    insert,
    upsert,
    values,
)
from rollbook.operators import loading
from rollbook.operators.admission import prepare_valid_rows
from rollbook.operators.instalments import ResumableLoad
from rollbook.specs import CONTACTS, NOTES, USERS, VISITS
from tests import row_by_row
from tests.support import assert_rows_equal, make_df, physical_plan, utc

NOW = utc(2025, 4, 1, 12)
OFFER_SCHEMA = "full_name string, email string, age bigint"
FIVE_USERS = [
    (f"Имя {number}", f"user{number}@example.test", 20 + number)
    for number in range(1, 6)
]


@pytest.fixture
def users(home):
    return home.create(USERS)


def insert_offers(table, rows, **options):
    return insert(
        table,
        values(table.spark, rows, OFFER_SCHEMA),
        **{"skip_conflicts": True, "now": NOW, **options},
    )


def test_load_returns_rows_with_ids_in_input_order_and_same_timestamp(users):
    result = insert_offers(users, FIVE_USERS, now=None)
    assert_rows_equal(
        result.rows.drop("created_at", "ord"),
        [(id_, *user) for id_, user in enumerate(FIVE_USERS, 1)],
    )
    assert result.rows.select("created_at").distinct().count() == 1


def test_skipped_rows_consume_ids_across_table_reopens(home, users):
    insert_offers(users, FIVE_USERS)
    rerun = insert_offers(home.open("users"), FIVE_USERS)
    assert (rerun.count, rerun.ids_drawn) == (0, 5)
    assert_rows_equal(
        insert_offers(home.open("users"), [("New", "new", None)]).rows.select("id"),
        [(11,)],
    )


def test_deduplicates_on_exact_key_and_keeps_first_row(users):
    insert_offers(
        users,
        [
            ("first", "a", None),
            ("second", "a", 1),
            ("upper", "A", 2),
            ("spaced", "a ", 3),
            ("", "", -1),
        ],
    )
    assert_rows_equal(
        users.read("id", "full_name"),
        [(1, "first"), (3, "upper"), (4, "spaced"), (5, "")],
    )


def test_invalid_row_fails_load_even_if_it_is_a_duplicate(home, users):
    with pytest.raises(ConstraintViolation) as exc_info:
        insert_offers(
            users,
            [("a", "a", 1), (None, "a", 1), ("я" * 121, "b", 2**31), (None, "c", 1)],
        )
    assert exc_info.value.counts == {
        ("full_name", "required"): 2,
        ("full_name", "too_long"): 1,
        ("age", "out_of_range"): 1,
    }
    assert (home.open("users").row_count, home.open("users").last_id) == (0, 0)


def test_only_excess_trailing_spaces_are_truncated_before_key_comparison(users):
    insert_offers(
        users, [("🌿" * 120 + "  ", "я" * 120, 2**31 - 1), ("b", "я" * 120 + " ", None)]
    )
    assert_rows_equal(users.read("full_name", "email"), [("🌿" * 120, "я" * 120)])


@pytest.mark.parametrize("emails", [["new", "new"], ["new", "stored"]])
def test_plain_insert_fails_on_key_conflict(users, emails):
    insert_offers(users, [("n", "stored", None)], skip_conflicts=False)
    with pytest.raises(ConstraintViolation, match="email unique: 1"):
        insert_offers(
            users, [("n", email, None) for email in emails], skip_conflicts=False
        )
    assert_rows_equal(users.read("email"), [("stored",)])


def test_default_applies_to_omitted_column_but_not_explicit_null(spark, home):
    visits = home.create(VISITS)
    insert(visits, values(spark, [("same",), ("same",)], "message string"), now=NOW)
    with pytest.raises(ConstraintViolation, match="created_at required"):
        insert(
            visits, values(spark, [("a", None)], "message string, created_at timestamp")
        )
    with pytest.raises(ConstraintViolation, match="message required"):
        insert(visits, values(spark, [(NOW,)], "created_at timestamp"))
    assert_rows_equal(visits.read(), [(1, "same", NOW), (2, "same", NOW)])


def test_load_timestamp_requires_time_zone(users):
    with pytest.raises(ValueError, match="no time zone"):
        insert_offers(users, FIVE_USERS, now=datetime(2025, 1, 1))


def test_columns_match_by_name_and_values_are_safe_from_sql_injection(spark, home):
    contacts = home.create(CONTACTS)
    insert(
        contacts,
        values(spark, [("'); DROP TABLE t; --", "%s \\")], "email string, name string"),
    )
    assert_rows_equal(contacts.read(), [(1, "%s \\", "'); DROP TABLE t; --")])
    with pytest.raises(ValueError, match="takes no columns"):
        insert(contacts, values(spark, [(5, "x")], "id bigint, name string"))


def test_non_integer_string_fails_type_validation(spark, users):
    with pytest.raises(ConstraintViolation, match="age wrong_type: 1"):
        insert(
            users,
            values(
                spark,
                [("a", "a", "30"), ("b", "b", "old")],
                OFFER_SCHEMA.replace("bigint", "string"),
            ),
        )


def test_empty_load_is_noop(users):
    result = insert_offers(users, [])
    assert (result.count, result.rows.count(), users.last_id) == (0, 0, 0)


def test_row_skipped_on_one_unique_key_does_not_reserve_the_other(spark, home):
    spec = TableSpec(
        "badges",
        (Field("holder name"), Field("seen", "timestamp")),
        (("holder name",), ("seen",)),
    )
    first_ts = utc(2025, 11, 2, 5, 30)
    second_ts = utc(2025, 11, 2, 6, 30)
    rows = [
        ("a", first_ts),
        ("b", first_ts),
        ("b", second_ts),
        ("a", None),
        (None, None),
        (None, None),
    ]
    result = insert(
        home.create(spec),
        values(spark, rows, "`holder name` string, seen timestamp"),
        skip_conflicts=True,
    )
    assert_rows_equal(result.rows.select("id"), [(1,), (3,), (5,), (6,)])


@pytest.mark.parametrize("lookup_rows", [0, 2])
def test_small_load_does_not_shuffle_large_table(
    spark, users, monkeypatch, lookup_rows
):
    monkeypatch.setattr(loading, "LOOKUP_ROWS", lookup_rows)
    insert_offers(users, [("n", str(number), None) for number in range(200)])
    small_batch = prepare_valid_rows(
        values(spark, [("n", "7", None), ("n", "new", None)], OFFER_SCHEMA), USERS
    )
    candidates_df = loading.find_conflict_candidates(users, small_batch)
    assert "hashpartitioning" not in physical_plan(candidates_df)
    assert (
        "PushedFilters: [In(email, [7,new])]" in physical_plan(candidates_df)
    ) == bool(lookup_rows)
    assert_rows_equal(candidates_df.select("email"), [("7",)])
    assert_rows_equal(
        loading.append_validated(users, small_batch, skip_conflicts=True).rows.select(
            "id", "email"
        ),
        [(202, "new")],
    )


def test_stale_writer_commits_after_concurrent_write(home, users):
    stale_table = home.open("users")
    insert_offers(users, [("winner", "shared", None), ("winner", "shared", None)])
    result = insert_offers(
        stale_table, [("loser", "shared", None), ("loser", "own", None)]
    )
    assert_rows_equal(result.rows.select("id", "email"), [(4, "own")])
    assert_rows_equal(
        home.open("users").read("id", "full_name"), [(1, "winner"), (4, "loser")]
    )


def inject_concurrent_writes(table, home, emails):
    """Patch ``table.commit`` so a concurrent writer inserts the next of ``emails`` before each attempt to commit rows."""
    original_commit = table.commit
    pending_emails = list(emails)

    def commit_after_concurrent_write(parts=(), **changes):
        if parts and pending_emails:
            insert_offers(home.open("users"), [("small", pending_emails.pop(0), None)])
        original_commit(parts, **changes)

    return patch.object(table, "commit", commit_after_concurrent_write)


def test_large_load_retries_commit_conflicts_without_restaging_each_time(home, users):
    with inject_concurrent_writes(users, home, ["a", "b", "7", "c", "d"]), patch.object(
        users, "stage", wraps=users.stage
    ) as stage_spy:
        result = insert_offers(
            users, [("large", str(number), None) for number in range(100)]
        )
    assert (
        stage_spy.call_count == 3
    ), "written once, renumbered once, and once more for the key that was taken"
    assert_rows_equal(
        result.rows.select("id", "email"),
        [(number + 2, str(number)) for number in range(100) if number != 7],
    )
    assert_rows_equal(
        users.read("id").filter("full_name = 'small'"),
        [(1,), (102,), (103,), (104,), (105,)],
    )


def test_load_reserves_new_ids_when_concurrent_restore_uses_reserved_id(
    spark, home, users, monkeypatch
):
    def reserve_with_concurrent_restore(table, count):
        last_id = original_reserve_ids(table, count)
        if last_id == 1:
            home.open("users").append(
                first_result.rows.withColumns(
                    {"id": F.lit(3), "email": F.lit("restored")}
                )
            )
        return last_id

    first_result = insert_offers(home.open("users"), [("n", "first", None)])
    original_reserve_ids = loading.reserve_ids
    monkeypatch.setattr(loading, "reserve_ids", reserve_with_concurrent_restore)
    insert_offers(users, FIVE_USERS)
    assert_rows_equal(users.read("id"), [(id_,) for id_ in (1, 3, 7, 8, 9, 10, 11)])


def test_load_fails_after_max_commit_attempts(home, users, monkeypatch):
    monkeypatch.setattr(loading, "COMMIT_ATTEMPTS", 2)
    with inject_concurrent_writes(users, home, "ab"), pytest.raises(CommitConflict):
        insert_offers(users, FIVE_USERS)
    assert home.open("users").row_count == 2


def test_plain_insert_fails_on_concurrent_key_conflict(home, users):
    stale_table = home.open("users")
    insert_offers(users, [("winner", "shared", None)])
    with pytest.raises(ConstraintViolation):
        insert_offers(stale_table, [("loser", "shared", None)], skip_conflicts=False)
    assert home.open("users").row_count == 1


def test_restore_advances_id_sequence_and_is_idempotent(spark, home):
    notes = home.create(
        NOTES, initial=make_df(spark, [(1, "kept")], "id bigint, text string")
    )
    backup_df = make_df(
        spark, [(1, "other"), (2**40, "b"), (2**40, "a")], "id bigint, text string"
    )
    assert [
        loading.restore(notes, backup_df, order=["text"]).count for _ in range(2)
    ] == [1, 0]
    insert(notes, values(spark, [("next",)], "text string"))
    assert_rows_equal(notes.read(), [(1, "kept"), (2**40, "a"), (2**40 + 1, "next")])


def test_repeated_upsert_leaves_rows_unchanged(spark, users):
    insert_offers(users, [("old", "a", 1), ("same", "b", 2)])
    rows = [("new", "a", None), ("same", "b", 2), ("early", "c", 3), ("late", "c", 4)]
    offers = values(spark, rows, OFFER_SCHEMA)
    upsert_ts = utc(2026, 1, 1)
    assert [
        upsert(users, offers, ["full_name", "age"], now=upsert_ts).count
        for _ in range(2)
    ] == [2, 0]
    assert_rows_equal(
        users.read(),
        [
            (1, "new", "a", None, NOW),
            (2, "same", "b", 2, NOW),
            (5, "late", "c", 4, upsert_ts),
        ],
    )
    assert users.last_id == 10


def test_upsert_rewrites_only_parts_with_changed_rows(spark, users):
    for email in "abc":
        insert_offers(users, [("old", email, None), ("old", email.upper(), None)])
    first_part, *unchanged_parts = users.state.parts
    upsert(
        users,
        values(
            spark,
            [("new", "a", None), ("old", "b", None), ("new", "d", None)],
            OFFER_SCHEMA,
        ),
        ["full_name"],
    )
    assert first_part not in users.state.parts and set(unchanged_parts) < set(
        users.state.parts
    )
    assert_rows_equal(
        users.read("full_name", "email"),
        [("new" if email in "ad" else "old", email) for email in "abcdABC"],
    )


def batched_offers(spark):
    rows = [(ord_, ord_ // 3, "n", f"user{ord_}", None, NOW) for ord_ in range(60)]
    return make_df(
        spark,
        rows,
        f"ord bigint, batch_id bigint, {OFFER_SCHEMA}, received_at timestamp",
    )


def test_interrupted_load_exposes_complete_batches_and_resumes_without_rereading_input(
    spark, home, users
):
    interrupted = ResumableLoad(users, "feed")
    interrupted.begin(batched_offers(spark), instalments=3)
    first_part = interrupted.write_next()
    interrupted.commit(first_part)
    assert interrupted.write_next().rows > 0

    visible_ords = [row["ord"] for row in home.open("users").read("ord").collect()]
    assert (
        len(visible_ords)
        == first_part.rows
        == 3 * len({ord_ // 3 for ord_ in visible_ords})
    )

    resumed = ResumableLoad(home.open("users"), "feed")
    resumed.run(
        batched_offers(spark).filter(
            "raise_error('The input was read again.') IS NULL"
        ),
        instalments=3,
    )
    assert first_part in resumed.table.state.parts
    assert_rows_equal(
        resumed.table.read("id", "email"),
        [(ord_ + 1, f"user{ord_}") for ord_ in range(60)],
    )


def test_resumable_load_skips_keys_inserted_by_concurrent_writer(spark, home, users):
    load = ResumableLoad(users, "feed")
    load.begin(batched_offers(spark), instalments=3)
    insert_offers(home.open("users"), [("other", "user7", None)])
    load.run(batched_offers(spark), instalments=3)
    assert users.row_count == 60
    assert_rows_equal(
        users.read("id", "email").filter("email = 'user7'"), [(61, "user7")]
    )


@pytest.mark.parametrize(
    "changes",
    [
        {"unique": (("missing",),)},
        {"fields": (Field("a"), Field("a"))},
        {"fields": (Field("ord"),)},
    ],
)
def test_invalid_table_spec_is_rejected(changes):
    with pytest.raises(ValueError, match="Table contacts"):
        replace(CONTACTS, **changes)


OFFER_STRATEGY = st.tuples(
    st.sampled_from(["Анна", "", "x", "y", "z", "w", None]),
    st.sampled_from(["a", "A", "b", "c", "", "я" * 120, "я" * 120 + " "]),
    st.sampled_from([None, 1, 2]),
)


@settings(max_examples=4)
@given(
    batches=st.lists(
        st.lists(OFFER_STRATEGY, min_size=2, max_size=5), min_size=3, max_size=3
    )
)
def test_successive_loads_match_row_by_row_inserts(spark, batches):
    table = Location(spark).create(USERS)
    expected = {}
    last_id = 0
    for batch in batches:
        if not all(row_by_row.is_valid_user(*user) for user in batch):
            with pytest.raises(ConstraintViolation):
                insert_offers(table, batch)
            continue
        insert_offers(table, batch)
        for name, email, age in batch:
            last_id += 1
            expected.setdefault(email[:120], (last_id, name, email[:120], age, NOW))
    assert_rows_equal(table.read(), expected.values())
    assert table.last_id == last_id
