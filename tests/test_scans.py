"""Tests for column pruning and predicate pushdown."""

import re

import pytest

from rollbook.plans import activity, audits, estimates, feed_checks
from tests.support import physical_plan


@pytest.fixture(scope="module")
def verbose(spark):
    """Return a session that does not truncate scan metadata in query plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (activity.daily_table_growth, {"created_at"}),
        (audits.id_gaps, {"id", "created_at"}),
        (estimates.approx_new_emails, {"email"}),
        (estimates.approx_hot_emails, {"email"}),
        (feed_checks.check_unique_emails, {"ord", "id", "email"}),
        (
            feed_checks.batch_manifest_check,
            {"ord", "batch_id", "host", "declared_rows"},
        ),
    ],
)
def test_scans_prune_unused_columns(verbose, supplied, job, columns):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>", physical_plan(job(verbose, supplied.path))
    )
    assert set(re.findall(r"(\w+):", ",".join(read_schemas))) == columns


def test_null_filter_is_pushed_down_to_scan(verbose, supplied):
    plan = physical_plan(feed_checks.check_required_columns(verbose, supplied.path))
    assert "PushedFilters: [Or(IsNull(full_name),IsNull(email))]" in plan
