"""DuckDB SQL for the results of :mod:`rollbook.plans.imports`."""

from rollbook.plans.stores_sql import INVALID_NAME_OR_EMAIL, LAST_USER_ID, LOAD_TIME

REGISTRY_WITH_CONTACTS = f"""
WITH drawn AS (
    SELECT {LAST_USER_ID} + row_number() OVER (ORDER BY ord) AS id,
           substr(full_name, 1, 120) AS full_name, substr(email, 1, 120) AS email
    FROM (SELECT ord, name AS full_name, email FROM contact_entries)
    WHERE NOT {INVALID_NAME_OR_EMAIL})
SELECT id, full_name, email, age, created_at FROM stored_users
UNION ALL
SELECT id, full_name, email, NULL, {LOAD_TIME} FROM drawn
WHERE email NOT IN (SELECT email FROM stored_users)
QUALIFY row_number() OVER (PARTITION BY email ORDER BY id) = 1"""

CONTACTS_UNIQUE_ON_NAME_AND_EMAIL = """
SELECT row_number() OVER (ORDER BY ord) AS id, ord, name, email FROM contact_entries
QUALIFY name IS NULL OR email IS NULL OR row_number() OVER (PARTITION BY name, email ORDER BY ord) = 1"""

MERGED_ID_MAP = f"""
WITH drawn AS (SELECT *, {LAST_USER_ID} + row_number() OVER (ORDER BY origin, id) AS drawn_id FROM user_dumps),
firsts AS (SELECT *, min(drawn_id) OVER (PARTITION BY email) AS first_id FROM drawn)
SELECT origin, d.id AS old_id, coalesce(s.id, first_id) AS new_id,
       CASE WHEN s.id IS NOT NULL THEN 'already_stored' WHEN drawn_id = first_id THEN 'inserted' ELSE 'repeat' END
           AS action
FROM firsts d LEFT JOIN (SELECT email, min(id) AS id FROM stored_users GROUP BY email) s USING (email)"""

RESTORED_VISITS = """
SELECT id, message, created_at FROM visit_backup
WHERE message IS NOT NULL AND created_at IS NOT NULL AND id NOT IN (SELECT id FROM stored_visits)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at, message) = 1"""
