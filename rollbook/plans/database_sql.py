"""DuckDB reference queries for :mod:`rollbook.plans.database`."""

from rollbook.plans.stores_sql import LOAD_BY_BATCH, NEW_VISITS

ALL_STORED_VISITS = "SELECT id, message, created_at FROM stored_visits"

VISITS_READ_BACK = f"""
WITH {NEW_VISITS},
visits AS (SELECT id, message, created_at FROM stored_visits UNION ALL SELECT id, message, created_at FROM new_visits)
SELECT 'inserted' AS kind, row_number() OVER (ORDER BY id) AS position, id, message, created_at, NULL AS total_rows
FROM new_visits
UNION ALL
SELECT 'latest', row_number() OVER (ORDER BY id DESC) AS position, *, NULL FROM visits QUALIFY position <= 5
UNION ALL
SELECT 'total', 1, NULL, NULL, NULL, count(*) FROM visits"""

# The database generates the ids of new users, so they are NULL here.
REGISTRY_WITHOUT_NEW_IDS = f"""
WITH {LOAD_BY_BATCH}
SELECT email, id, full_name, age, false AS is_new FROM stored_users
UNION ALL
SELECT email, NULL, full_name, age, true FROM new_users"""
