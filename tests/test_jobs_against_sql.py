"""Every job whose result SQL can state, against DuckDB, on supplied, awkward and empty tables."""

import re
from functools import partial

import pytest

from rollbook.plans import (
    activity,
    activity_sql,
    audits,
    audits_sql,
    durability,
    durability_sql,
    feed_checks,
    feed_checks_sql,
    identity,
    identity_sql,
    imports,
    imports_sql,
    registry,
    registry_sql,
    reports,
    reports_sql,
    resends,
    resends_sql,
    visit_log,
    visit_log_sql,
)
from rollbook.session import run_concurrently
from rollbook.streaming import users, users_sql, visits, visits_sql
from tests.support import assert_matches_sql, physical_plan

SQL_BY_JOB = {
    visit_log.visit_log_append: visit_log_sql.VISIT_RECEIPTS,
    visit_log.visit_log_first_start: visit_log_sql.FIRST_START_SUMMARY,
    visit_log.visit_log_restart: visit_log_sql.COUNTS_ACROSS_RESTART,
    visit_log.visit_run_readbacks: visit_log_sql.RUN_READBACKS,
    visit_log.latest_visits: visit_log_sql.LATEST_VISITS,
    visit_log.renumber_visit_log: visit_log_sql.RENUMBERED_VISITS,
    registry.user_registry_load: registry_sql.REGISTRY_LISTING,
    registry.small_load_into_large_registry: registry_sql.SIGNUP_OUTCOMES,
    registry.user_registry_rerun: registry_sql.RERUN_STAGES,
    registry.user_load_with_quarantine: registry_sql.USERS_INSERTED_SKIPPING_INVALID,
    registry.user_upsert_latest: registry_sql.UPSERTED_REGISTRY,
    registry.user_load_resume: registry_sql.REGISTRY_WITH_ARRIVALS,
    reports.user_registry_text_report: reports_sql.USER_REPORT_LINES,
    reports.user_registry_html_report: reports_sql.RAW_USER_PAGES,
    reports.user_pages_escaped: reports_sql.ESCAPED_USER_PAGES,
    reports.refresh_changed_pages: reports_sql.PAGE_REFRESH_ACTIONS,
    reports.user_listing_export: reports_sql.USER_LISTING,
    reports.visit_log_text_export: reports_sql.VISIT_LOG_LINES,
    reports.contacts_aligned_dump: reports_sql.ALIGNED_CONTACT_LINES,
    reports.notes_insert_script: reports_sql.NOTE_INSERT_STATEMENTS,
    durability.contacts_round_trip: durability_sql.NUMBERED_CONTACTS,
    durability.notes_round_trip: durability_sql.NOTES_AFTER_REOPENING,
    durability.location_inventory: durability_sql.TABLES_BY_LOCATION,
    durability.stack_stop_and_start: durability_sql.TABLES_AFTER_TWO_STARTS,
    durability.archive_visits_by_day: durability_sql.VISITS_PER_DAY,
    imports.migrate_contacts_to_registry: imports_sql.REGISTRY_WITH_CONTACTS,
    imports.skip_conflicts_nullable_key: imports_sql.CONTACTS_UNIQUE_ON_NAME_AND_EMAIL,
    imports.merge_registries: imports_sql.MERGED_ID_MAP,
    imports.restore_visits_skip_ids: imports_sql.RESTORED_VISITS,
    feed_checks.check_required_columns: feed_checks_sql.MISSING_REQUIRED_VALUES,
    feed_checks.check_lengths_and_ranges: feed_checks_sql.OUT_OF_BOUNDS_VALUES,
    feed_checks.check_unique_emails: feed_checks_sql.EMAIL_COLLISIONS,
    feed_checks.offer_outcomes: feed_checks_sql.OFFER_OUTCOMES,
    feed_checks.batch_verdicts: feed_checks_sql.BATCH_VERDICTS,
    feed_checks.batch_manifest_check: feed_checks_sql.MANIFEST_PROBLEMS,
    feed_checks.load_health_by_version: feed_checks_sql.REJECTIONS_BY_DAY_AND_VERSION,
    feed_checks.sequence_usage: feed_checks_sql.REMAINING_IDS,
    feed_checks.offer_column_profile: feed_checks_sql.OFFER_COLUMN_PROFILE,
    resends.resent_batches: resends_sql.RESENT_BATCHES,
    resends.id_waste_by_host: resends_sql.IDS_WASTED_PER_HOST,
    resends.repeated_deliveries: resends_sql.REPEATS_PER_FEED_AND_DAY,
    audits.verify_visit_backup: audits_sql.BACKUP_MISMATCHES,
    audits.compare_registries: audits_sql.REGISTRY_DRIFT,
    audits.id_gaps: audits_sql.ID_GAPS,
    audits.visits_out_of_time_order: audits_sql.VISITS_OUT_OF_TIME_ORDER,
    identity.email_variant_groups: identity_sql.EMAIL_VARIANT_GROUPS,
    identity.user_change_history: identity_sql.USER_VERSIONS,
    activity.daily_table_growth: activity_sql.DAILY_TOTALS,
    activity.host_activity: activity_sql.ACTIVITY_PER_HOST,
    activity.version_rollout: activity_sql.HOSTS_PER_DAY_AND_VERSION,
    visits.stream_latest_visits: visits_sql.LATEST_VISITS_WITH_TOTAL,
    visits.stream_hourly_visits: visits_sql.VISITS_PER_HOUR,
    visits.stream_restart_bursts: visits_sql.RESTART_BURSTS,
    users.stream_user_registry: users_sql.USERS_INSERTED_ON_ARRIVAL,
    users.stream_user_pages: users_sql.PUBLISHED_PAGE_BODIES,
    users.stream_batch_status: users_sql.BATCH_STATUS,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_gives_the_rows_of_its_sql(spark, job, supplied, awkward, empty):
    def check(data):
        result = job(spark, data.path)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result)
        )
        assert_matches_sql(result, data, SQL_BY_JOB[job])

    run_concurrently(
        spark, *(partial(check, data) for data in (supplied, awkward, empty))
    )
