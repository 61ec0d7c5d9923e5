"""DuckDB reference queries for :mod:`rollbook.plans.durability`."""

from rollbook.plans.stores_sql import OFFERS

NUMBERED_CONTACTS = (
    "SELECT row_number() OVER (ORDER BY ord) AS id, name, email FROM contact_entries"
)

NOTES_AFTER_REOPENING = """
SELECT row_number() OVER (ORDER BY ord) AS id, text FROM note_entries
UNION ALL
SELECT count(*) + 1, 'reopened' FROM note_entries"""

TABLES_BY_LOCATION = """
WITH kept AS (
    SELECT 'visits' AS table_name, count(*) AS row_count FROM stored_visits
    UNION ALL SELECT 'users', count(*) FROM stored_users
    UNION ALL SELECT 'contacts', count(*) FROM contact_entries
    UNION ALL SELECT 'notes', count(*) FROM note_entries
    UNION ALL SELECT 'test', 0)
SELECT 'kept' AS location, table_name, true AS listed, row_count FROM kept
UNION ALL
SELECT 'fresh', table_name, false, NULL FROM kept"""

TABLES_AFTER_TWO_STARTS = f"""
WITH {OFFERS}
SELECT 'users' AS table_name, row_number() OVER (ORDER BY ord) AS id, full_name, email, age, NULL::VARCHAR AS message
FROM offers WHERE NOT rejected
QUALIFY row_number() OVER (PARTITION BY email ORDER BY ord) = 1
UNION ALL
SELECT 'visits', 1, NULL, NULL, NULL, 'База данных инициализирована'"""

VISITS_PER_DAY = """
SELECT timezone('UTC', created_at)::DATE AS visit_day, count(*) AS visits, min(id) AS lowest_id,
       max(id) AS highest_id, sum(length(message))::BIGINT AS message_chars
FROM stored_visits GROUP BY visit_day"""
