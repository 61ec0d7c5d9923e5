"""DuckDB SQL equivalents of the plans in :mod:`rollbook.plans.reports`."""

from rollbook.plans.stores_sql import CREATED_AT_TEXT, LOAD_BY_BATCH, VISIT_LINE

USER_REPORT_LINES = f"""
WITH {LOAD_BY_BATCH},
cells AS (
    SELECT 3 AS line_no, 'id' AS id, 'full_name' AS full_name, 'email' AS email, 'age' AS age
    UNION ALL
    SELECT 4 + row_number() OVER (ORDER BY id), id::VARCHAR, full_name, email, coalesce(age::VARCHAR, '') FROM registry)
SELECT line_no,
       repeat(' ', 3 - length(id)) || id || '  ' || full_name || repeat(' ', 20 - length(full_name)) || ' '
       || email || repeat(' ', 22 - length(email)) || ' ' || repeat(' ', 3 - length(age)) || age AS line
FROM cells
UNION ALL
SELECT 1, 'SELECT вернул ' || count(*) || ' записей из таблицы users:' FROM registry
UNION ALL
SELECT unnest([2, 4, count(*) + 5]), repeat('-', 55) FROM registry
UNION ALL
SELECT count(*) + 6, 'Всего пользователей: ' || count(*) FROM registry"""

_PAGINATION_CTES = f"""
filled AS (
    SELECT page_no, count(*) AS row_count, min(id) AS first_id, max(id) AS last_id,
           string_agg('<tr><td>' || id || '</td><td>' || full_name || '</td><td>' || email || '</td><td>' || age
                      || '</td><td>' || {CREATED_AT_TEXT} || '</td></tr>', '' ORDER BY id) AS body
    FROM (SELECT *, (row_number() OVER (ORDER BY id) + 99) // 100 AS page_no FROM shown)
    GROUP BY page_no),
user_pages AS (SELECT * FROM filled UNION ALL SELECT 1, 0, NULL, NULL, '' WHERE NOT EXISTS (FROM filled))"""

_RAW_PAGES = f"""{LOAD_BY_BATCH},
shown AS (SELECT * REPLACE (coalesce(age::VARCHAR, 'None') AS age) FROM registry), {_PAGINATION_CTES}"""

RAW_USER_PAGES = f"WITH {_RAW_PAGES} SELECT page_no, row_count, body FROM user_pages"

ESCAPED_USER_PAGES = f"""
WITH shown AS (
    SELECT id, coalesce(age::VARCHAR, '') AS age, created_at, escaped[1] AS full_name, escaped[2] AS email
    FROM (SELECT *, [replace(replace(replace(replace(replace(
                         value, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;')
                     FOR value IN [full_name, email]] AS escaped
          FROM stored_users)),
{_PAGINATION_CTES}
SELECT * FROM user_pages"""

PAGE_REFRESH_ACTIONS = f"""
WITH {_RAW_PAGES}
SELECT page_no,
       CASE WHEN page_no > 1 AND old_rows <= 0 THEN 'new' WHEN old_rows < row_count THEN 'rewritten' ELSE 'kept' END
           AS action,
       row_count, first_id, last_id
FROM (SELECT *, (SELECT count(*) FROM stored_users) - (page_no - 1) * 100 AS old_rows FROM user_pages)"""

USER_LISTING = "SELECT row_number() OVER (ORDER BY id) AS position, id, full_name, email, age FROM stored_users"

VISIT_LOG_LINES = f"SELECT row_number() OVER (ORDER BY id DESC) AS line_no, id, {VISIT_LINE} AS line FROM stored_visits"

ALIGNED_CONTACT_LINES = r"""
WITH cells AS (
    SELECT 1 AS line_no, 'id' AS id, 'name' AS name, 'email' AS email
    UNION ALL
    SELECT 2 + row_number() OVER (ORDER BY ord), (row_number() OVER (ORDER BY ord))::VARCHAR,
           regexp_replace(coalesce(name, ''), '[\t\r\n]', ' ', 'g'),
           regexp_replace(coalesce(email, ''), '[\t\r\n]', ' ', 'g')
    FROM contact_entries),
sized AS (
    SELECT *, max(length(id)) OVER () AS id_width, max(length(name)) OVER () AS name_width,
           max(length(email)) OVER () AS email_width
    FROM cells)
SELECT line_no,
       repeat(' ', id_width - length(id)) || id || ' | ' || name || repeat(' ', name_width - length(name)) || ' | '
       || email || repeat(' ', email_width - length(email)) AS line
FROM sized
UNION ALL
SELECT 2, repeat('-', id_width) || '-+-' || repeat('-', name_width) || '-+-' || repeat('-', email_width)
FROM sized WHERE line_no = 1
UNION ALL
SELECT count(*) + 3, if(count(*) = 1, '(1 row)', '(' || count(*) || ' rows)') FROM contact_entries"""

NOTE_INSERT_STATEMENTS = """
SELECT statement_no, count(*) AS row_count,
       'INSERT INTO notes (text) VALUES '
       || string_agg('(' || coalesce('''' || replace(text, '''', '''''') || '''', 'NULL') || ')', ',' ORDER BY ord)
       || ';' AS statement
FROM (SELECT *, (row_number() OVER (ORDER BY ord) + 99) // 100 AS statement_no FROM note_entries)
GROUP BY statement_no"""
