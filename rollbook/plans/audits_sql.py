"""DuckDB reference queries for :mod:`rollbook.plans.audits`."""

BACKUP_MISMATCHES = """
SELECT id,
       CASE WHEN backup_rows = 0 THEN 'not_in_backup' WHEN NOT in_log THEN 'not_in_log'
            WHEN wrong_messages + wrong_times > 0 THEN 'differs' WHEN backup_rows > 1 THEN 'repeated' END AS problem,
       backup_rows, wrong_messages, wrong_times
FROM (SELECT coalesce(s.id, b.id) AS id, count(s.id) > 0 AS in_log, count(b.id) AS backup_rows,
             count(*) FILTER (s.id = b.id AND s.message IS DISTINCT FROM b.message) AS wrong_messages,
             count(*) FILTER (s.id = b.id AND s.created_at IS DISTINCT FROM b.created_at) AS wrong_times
      FROM stored_visits s FULL JOIN visit_backup b ON s.id = b.id
      GROUP BY 1)
WHERE problem IS NOT NULL"""

REGISTRY_DRIFT = """
WITH classed AS (
    SELECT d.origin,
           CASE WHEN s.full_name = d.full_name AND s.age IS NOT DISTINCT FROM d.age AND s.created_at = d.created_at
                    THEN 'identical'
                WHEN s.id IS NOT NULL THEN 'changed'
                WHEN d.email IN (SELECT email FROM stored_users) THEN 'renumbered'
                WHEN d.id IN (SELECT id FROM stored_users) THEN 'new_id_taken'
                ELSE 'new_id_free' END AS class
    FROM user_dumps d LEFT JOIN stored_users s ON s.id = d.id AND s.email = d.email),
found AS (
    SELECT origin, count(s.id) AS users
    FROM (SELECT DISTINCT origin, email FROM user_dumps) LEFT JOIN stored_users s USING (email)
    GROUP BY origin)
SELECT origin, count(*) AS dump_rows, count(*) FILTER (class = 'identical') AS identical,
       count(*) FILTER (class = 'changed') AS changed, count(*) FILTER (class = 'renumbered') AS renumbered,
       count(*) FILTER (class = 'new_id_taken') AS new_id_taken, count(*) FILTER (class = 'new_id_free') AS new_id_free,
       (SELECT count(*) FROM stored_users) - found.users AS missing
FROM classed JOIN found USING (origin)
GROUP BY origin, found.users"""

ID_GAPS = """
SELECT table_name, lag(id) OVER by_id + 1 AS first_missing, id - 1 AS last_missing,
       id - 1 - lag(id) OVER by_id AS missing_ids, lag(created_at) OVER by_id AS time_before, created_at AS time_after
FROM (SELECT 'users' AS table_name, id, created_at FROM stored_users
      UNION ALL
      SELECT 'visits', id, created_at FROM stored_visits)
WINDOW by_id AS (PARTITION BY table_name ORDER BY id)
QUALIFY missing_ids > 0"""

VISITS_OUT_OF_TIME_ORDER = """
SELECT *, epoch_us(newest_before) - epoch_us(created_at) AS behind_micros
FROM (SELECT id, created_at,
             max(created_at) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
      FROM stored_visits)
WHERE created_at < newest_before"""
