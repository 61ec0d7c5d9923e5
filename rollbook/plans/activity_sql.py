"""DuckDB reference queries for :mod:`rollbook.plans.activity`."""

from rollbook.plans.stores_sql import RUNS

DAILY_TOTALS = """
WITH created AS (
    SELECT timezone('UTC', created_at)::DATE AS report_day, true AS is_user FROM stored_users
    UNION ALL
    SELECT timezone('UTC', created_at)::DATE, false FROM stored_visits),
calendar AS (
    SELECT unnest(generate_series(min(report_day), max(report_day), INTERVAL 1 DAY))::DATE AS report_day FROM created),
daily AS (
    SELECT report_day, count(*) FILTER (is_user) AS new_users, count(*) FILTER (NOT is_user) AS new_visits
    FROM calendar LEFT JOIN created USING (report_day) GROUP BY report_day)
SELECT report_day, new_users, (sum(new_users) OVER (ORDER BY report_day))::BIGINT AS total_users,
       new_visits, (sum(new_visits) OVER (ORDER BY report_day))::BIGINT AS total_visits
FROM daily"""

ACTIVITY_PER_HOST = f"""
WITH {RUNS}
SELECT host, count(*) AS runs, min(received_at) AS first_seen, max(received_at) AS last_seen,
       count(DISTINCT timezone('UTC', received_at)::DATE) AS active_days,
       list(app_version ORDER BY ord DESC)[1] AS latest_version, list(ord ORDER BY ord DESC)[1:5] AS latest_ords
FROM runs GROUP BY host"""

HOSTS_PER_DAY_AND_VERSION = f"""
WITH {RUNS},
dated AS (
    SELECT *, timezone('UTC', received_at)::DATE AS visit_day,
           row_number() OVER (PARTITION BY host, app_version ORDER BY received_at) = 1 AS is_first
    FROM runs)
SELECT visit_day, app_version, count(*) AS runs, count(DISTINCT host) AS hosts, count(*) FILTER (is_first) AS new_hosts
FROM dated GROUP BY visit_day, app_version"""
