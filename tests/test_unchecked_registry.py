"""Stored users are not validated and may contain duplicate emails. These must not cause join fan-out."""

import pytest

from rollbook import insert, values
from rollbook.plans import audits, estimates, feed_checks, identity, imports, registry
from rollbook.plans.stores import open_registry
from tests import awkward_tables, row_by_row
from tests.support import assert_matches_sql, assert_rows_equal, write_tables
from tests.test_jobs_against_sql import SQL_BY_JOB


@pytest.fixture(scope="module")
def repeating(tmp_path_factory):
    tables = awkward_tables.build(seed=11)
    tables["stored_users"] = [
        (id_, name, "hot@example.test" if id_ % 3 == 0 else email, age, created_at)
        for id_, name, email, age, created_at in tables["stored_users"]
    ]
    return write_tables(tmp_path_factory.mktemp("repeating"), **tables)


@pytest.mark.parametrize(
    "job",
    [
        audits.compare_registries,
        feed_checks.batch_verdicts,
        identity.user_change_history,
        imports.merge_registries,
        registry.user_registry_load,
    ],
)
def test_job_matches_reference_sql(spark, repeating, job):
    assert_matches_sql(job(spark, repeating.path), repeating, SQL_BY_JOB[job])


def test_strict_load_counts_each_offer_once(spark, repeating):
    assert_rows_equal(
        registry.strict_user_load(spark, repeating.path),
        row_by_row.strict_verdicts(repeating),
    )


def test_new_emails_are_not_underestimated(spark, repeating):
    stored_emails = {user.email for user in repeating.rows("stored_users")}
    new_emails = (
        {offer.email for offer in repeating.rows("user_offers")}
        - stored_emails
        - {None}
    )
    assert estimates.approx_new_emails(spark, repeating.path).first()[
        "new_emails"
    ] == pytest.approx(len(new_emails), abs=2)


def test_insert_succeeds_despite_existing_duplicates(spark, repeating, home):
    users = open_registry(home, repeating.path)
    offers_df = values(
        spark,
        [("n", f"new{index}") for index in range(50)],
        "full_name string, email string",
    )
    assert insert(users, offers_df).count == 50
