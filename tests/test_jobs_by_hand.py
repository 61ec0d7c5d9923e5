"""Compare jobs against hand-computed results on a small dataset. All personal data is fictional."""

from datetime import date

import pytest

from rollbook.jobs import JOBS
from tests.support import assert_rows_equal, utc, write_tables

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)
LONG_AGO = utc(2024, 7, 1)
NOON = utc(2025, 1, 6, 12)
NIGHT = utc(2025, 1, 6, 23, 59)
NEXT_DAY = utc(2025, 1, 7)

OFFERS = [
    (1, 100, "Ann", "ann", 30, NOON),
    (2, 100, "Bo", "bo", None, NIGHT),
    (2, 100, "Bo", "bo", None, NIGHT),
    (3, 200, None, "cy", 5, NIGHT),
    (4, 200, "Di", "", 30, NEXT_DAY),
    (5, 300, "Bo", "bo", None, NEXT_DAY),
    (6, 300, "Ann", "ann", 30, NEXT_DAY),
]

TABLES = {
    "stored_users": [(10, "Ann", "ann", 30, LONG_AGO)],
    "user_offers": OFFERS,
    "signup_offers": OFFERS,
    "load_batches": [
        (100, "alpha", "v1", NOON, 2),
        (200, "alpha", "v1", NIGHT, 2),
        (400, "idle", "v2", NOON, 1),
    ],
    "visit_runs": [
        (1, "alpha", "v1", None, NOON),
        *[(2, "alpha", "v1", None, NEXT_DAY)] * 3,
        (3, "alpha", "v2", None, NIGHT),
        (4, "beta", "v1", None, NEXT_DAY),
        (5, None, "v1", None, NOON),
    ],
    "stored_visits": [
        (3, "same", LONG_AGO),
        (5, "twice", LONG_AGO),
        (8, "cut short", NOON),
        (2**32, "new", LONG_AGO),
    ],
    "visit_backup": [
        (3, "same", LONG_AGO),
        *[(5, "twice", LONG_AGO)] * 2,
        (6, "lost", LONG_AGO),
        (8, "cut", NOON),
        (8, None, NIGHT),
    ],
}

EXPECTED_ROWS_BY_JOB = {
    "offer_outcomes": [
        (1, 100, "already_stored", 11, 10),
        (2, 100, "inserted", 12, 12),
        (3, 200, "invalid", None, None),
        (4, 200, "rejected_with_batch", None, None),
        (5, 300, "repeat", 13, 12),
        (6, 300, "already_stored", 14, 10),
    ],
    "small_load_into_large_registry": [
        (2, "inserted", 12, "Bo", "bo", None, NOON, 2),
        *((ord_, "skipped", *[None] * 5, 2) for ord_ in (1, 5, 6)),
        *((ord_, "rejected", *[None] * 5, 2) for ord_ in (3, 4)),
    ],
    "load_health_by_version": [
        (MONDAY, "v1", 2, 1, 4, 1, 1, 0.5),
        (TUESDAY, None, 1, 0, 2, 0, 0, 0.0),
    ],
    "offer_column_profile": [
        ("full_name", 6, 1, 0, 3, 2, 2, 3, "Ann", 2),
        ("email", 6, 0, 1, 4, 2, 0, 3, "ann", 2),
        ("age", 6, 2, 0, 2, 1, 1, 2, "30", 3),
    ],
    "sequence_usage": [
        ("users", 1, 10, 4, 2_147_483_633),
        ("visits", 4, 4_294_967_296, 4, -2_147_483_653),
    ],
    "resent_batches": [(300, 100, 2, 2)],
    "id_waste_by_host": [("alpha", 2, 2, 1), (None, 1, 2, 2)],
    "repeated_deliveries": [
        ("user_offers", MONDAY, 4, 1, 2),
        ("user_offers", TUESDAY, 3, 0, 1),
        ("visit_runs", MONDAY, 3, 0, 1),
        ("visit_runs", TUESDAY, 4, 2, 3),
    ],
    "host_activity": [
        ("alpha", 3, NOON, NEXT_DAY, 2, "v2", (3, 2, 1)),
        ("beta", 1, NEXT_DAY, NEXT_DAY, 1, "v1", (4,)),
    ],
    "version_rollout": [
        (MONDAY, "v1", 1, 1, 1),
        (MONDAY, "v2", 1, 1, 1),
        (TUESDAY, "v1", 2, 2, 1),
    ],
    "verify_visit_backup": [
        (5, "repeated", 2, 0, 0),
        (6, "not_in_log", 1, 0, 0),
        (8, "differs", 2, 2, 1),
        (2**32, "not_in_backup", 0, 0, 0),
    ],
    "renumber_visit_log": [
        (1, "same", LONG_AGO, 3),
        (2, "twice", LONG_AGO, 5),
        (3, "cut short", NOON, 8),
        (4, "new", LONG_AGO, 2**32),
    ],
}


@pytest.fixture(scope="module")
def story(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("story"), **TABLES)


@pytest.mark.parametrize("job", EXPECTED_ROWS_BY_JOB)
def test_job_matches_hand_computed_rows(spark, story, job):
    assert_rows_equal(JOBS[job](spark, story.path), EXPECTED_ROWS_BY_JOB[job])
