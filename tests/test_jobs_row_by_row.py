"""Check jobs with sequential logic or nondeterministic ids against row-by-row references and invariants."""

from rollbook.plans.database_sql import ALL_STORED_VISITS
from rollbook.plans.identity import contact_identity_groups
from rollbook.plans.imports import (
    restore_users_any_conflict,
    user_csv_load,
    visit_json_load,
)
from rollbook.plans.registry import concurrent_user_loads, strict_user_load
from rollbook.plans.registry_sql import ADMITTED_OFFERS, REGISTERED_EMAILS
from rollbook.streaming.visits import stream_visit_log
from rollbook.streaming.visits_sql import APPENDED_VISITS_WITHOUT_IDS
from tests import row_by_row
from tests.support import assert_matches_sql, assert_rows_equal, collect_tuples


def assert_ids_are_new(inserted_df, stored_rows):
    ids = [id_ for (id_,) in collect_tuples(inserted_df.select("id"))]
    max_stored_id = max((row.id for row in stored_rows), default=0)
    assert len(set(ids)) == len(ids)
    assert all(id_ > max_stored_id for id_ in ids)


def test_strict_load_matches_sequential_batch_processing(spark, data, home):
    expected_outcomes = row_by_row.strict_verdicts(data)
    assert_rows_equal(strict_user_load(spark, data.path, home.path), expected_outcomes)

    committed_batch_ids = {
        batch_id
        for batch_id, outcome, _, _ in expected_outcomes
        if outcome == "committed"
    }
    inserted_df = (
        home.open("users").read("id", "ord", "email").filter("ord IS NOT NULL")
    )
    offers = [
        offer
        for offer in data.arrivals("user_offers")
        if offer.batch_id in committed_batch_ids
    ]
    assert_rows_equal(
        inserted_df.drop("id"), [(offer.ord, offer.email[:120]) for offer in offers]
    )
    assert_ids_are_new(inserted_df, data.rows("stored_users"))


def test_restore_skips_id_or_email_conflicts(spark, data, home):
    expected_outcomes = row_by_row.restore_outcomes(data)
    assert_rows_equal(
        restore_users_any_conflict(spark, data.path, home.path), expected_outcomes
    )

    keys = [(user.id, user.email) for user in data.rows("stored_users")]
    keys += [
        (id_, email)
        for _, id_, email, outcome in expected_outcomes
        if outcome == "inserted"
    ]
    assert_rows_equal(home.open("users").read("id", "email"), keys)
    assert home.open("users").last_id == max((id_ for id_, _ in keys), default=0)


def test_identity_groups_include_transitive_matches(spark, data):
    assert_rows_equal(
        contact_identity_groups(spark, data.path), row_by_row.identity_groups(data)
    )


def test_csv_lines_are_loaded_or_quarantined(spark, data, home):
    statuses = row_by_row.csv_statuses(data)
    assert_rows_equal(user_csv_load(spark, data.path, home.path), statuses)

    lines_by_ord = {row.ord: row.line for row in data.rows("user_csv_lines")}
    error_statuses = ("malformed", "invalid")
    quarantined = [
        (ord_, file, lines_by_ord[ord_], status)
        for ord_, file, status, *_ in statuses
        if status in error_statuses
    ]
    assert_rows_equal(home.open("quarantined_csv_lines").read(), quarantined)
    max_stored_id = max((user.id for user in data.rows("stored_users")), default=0)
    assert home.open("users").last_id == max_stored_id + len(statuses) - len(
        quarantined
    )


def test_json_lines_are_loaded_or_quarantined(spark, data, home):
    statuses = row_by_row.json_statuses(data)
    assert_rows_equal(visit_json_load(spark, data.path, home.path), statuses)

    lines_by_ord = {row.ord: row.line for row in data.rows("visit_json_lines")}
    quarantined = [
        (ord_, lines_by_ord[ord_], status)
        for ord_, status, *_ in statuses
        if status != "inserted"
    ]
    assert_rows_equal(home.open("quarantined_json_lines").read(), quarantined)


def test_concurrent_loads_keep_keys_unique_without_data_loss(spark, data, home):
    users_df = concurrent_user_loads(spark, data.path, home.path)
    assert_matches_sql(users_df.select("email"), data, REGISTERED_EMAILS)
    stored_users = data.rows("stored_users")
    assert_rows_equal(
        users_df.filter("ord IS NULL").drop("ord"),
        [tuple(vars(user).values()) for user in stored_users],
    )

    inserted_df = users_df.filter("ord IS NOT NULL")
    accepted_offers = collect_tuples(data.sql(ADMITTED_OFFERS))
    assert set(collect_tuples(inserted_df.drop("id"))) <= set(accepted_offers)
    assert_ids_are_new(inserted_df, stored_users)
    assert home.open("users").last_id == max(
        (user.id for user in stored_users), default=0
    ) + len(accepted_offers)


def test_streamed_runs_are_logged_exactly_once_with_increasing_ids(spark, data, home):
    visits_df = stream_visit_log(spark, data.path, home.path)
    assert_matches_sql(visits_df.drop("id"), data, APPENDED_VISITS_WITHOUT_IDS)
    assert_ids_are_new(visits_df, data.rows("stored_visits"))

    table = home.open("visits")
    batches = [
        sorted(collect_tuples(table.read_parts([part]).dropna().select("ord", "id")))
        for part in table.state.parts
    ]
    ids = [id_ for batch in batches for _, id_ in batch]
    assert ids == sorted(ids)
    assert_matches_sql(
        table.read(*table.spec.columns, "ord").filter("ord IS NULL").drop("ord"),
        data,
        ALL_STORED_VISITS,
    )
