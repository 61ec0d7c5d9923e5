"""DuckDB SQL for the results of :mod:`rollbook.plans.visit_log`."""

from rollbook.plans.stores_sql import CREATED_AT_TEXT, NEW_VISITS, RUNS, VISIT_LINE

VISIT_RECEIPTS = f"""
WITH {NEW_VISITS}
SELECT *, 'Вставлена запись: id=' || id || ', message=''' || message || ''', at=' || {CREATED_AT_TEXT} AS receipt
FROM new_visits"""

FIRST_START_SUMMARY = f"""
WITH {RUNS},
visits AS (
    SELECT 1 AS id, 'База данных инициализирована' AS message, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS created_at
    UNION ALL
    SELECT nth + 1, 'Hello from container ' || host, received_at FROM runs)
SELECT 1::BIGINT AS line_no, 'Всего записей в таблице visits: ' || count(*) AS line FROM visits
UNION ALL
SELECT 2, 'Последние 5 записей:'
UNION ALL
(SELECT 2 + row_number() OVER (ORDER BY id DESC), {VISIT_LINE} FROM visits ORDER BY id DESC LIMIT 5)"""

COUNTS_ACROSS_RESTART = f"""
WITH {NEW_VISITS},
visits AS (
    SELECT 0 AS pass, id, message FROM stored_visits
    UNION ALL SELECT 1, id, message FROM new_visits
    UNION ALL SELECT 2, id + (SELECT count(*) FROM new_visits), message FROM new_visits)
SELECT stage, count(id) AS total_rows, count(DISTINCT id) AS distinct_ids, max(id) AS highest_id,
       count(DISTINCT message) AS distinct_messages
FROM (VALUES ('before', 0), ('first_run', 1), ('restart', 2)) AS stages(stage, passes)
LEFT JOIN visits ON pass <= passes
GROUP BY stage"""

RUN_READBACKS = f"""
WITH {NEW_VISITS},
visits AS (SELECT NULL AS ord, id, message FROM stored_visits UNION ALL SELECT ord, id, message FROM new_visits)
SELECT ord, id, row_number() OVER (ORDER BY id) AS total_rows,
       list_reverse(list(id) OVER recent) AS latest_ids, list_reverse(list(message) OVER recent) AS latest_messages
FROM visits
WINDOW recent AS (ORDER BY id ROWS 4 PRECEDING)
QUALIFY ord IS NOT NULL"""

LATEST_VISITS = """
SELECT row_number() OVER (ORDER BY id DESC) AS position, id, message, created_at
FROM stored_visits ORDER BY id DESC LIMIT 5"""

RENUMBERED_VISITS = """
SELECT row_number() OVER (ORDER BY v.id) AS id, message, created_at, v.id AS old_id FROM stored_visits v"""
