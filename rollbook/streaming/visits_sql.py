"""DuckDB SQL for the final results of :mod:`rollbook.streaming.visits`."""

from rollbook.plans.stores_sql import NEW_VISITS, RUNS
from rollbook.plans.visit_log_sql import LATEST_VISITS

# IDs are omitted because they depend on micro-batch boundaries.
APPENDED_VISITS_WITHOUT_IDS = (
    f"WITH {NEW_VISITS} SELECT ord, message, created_at FROM new_visits"
)

LATEST_VISITS_WITH_TOTAL = f"SELECT *, (SELECT count(*) FROM stored_visits) AS total_rows FROM ({LATEST_VISITS})"

VISITS_PER_HOUR = f"""
WITH {RUNS}
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', coalesce(started_at, received_at)))) AS hour_start,
       count(*) AS visits, count(*) FILTER (epoch_us(received_at) - epoch_us(started_at) > 600000000) AS late_visits
FROM runs GROUP BY hour_start"""

RESTART_BURSTS = f"""
WITH {RUNS},
marked AS (
    SELECT *, epoch_us(started_at) - lag(epoch_us(started_at)) OVER (PARTITION BY host ORDER BY started_at) AS pause
    FROM runs WHERE started_at IS NOT NULL)
SELECT host, min(started_at) AS first_start, max(started_at) AS last_start, count(*) AS runs
FROM (SELECT *, count(*) FILTER (pause > 60000000) OVER (PARTITION BY host ORDER BY started_at) AS burst FROM marked)
GROUP BY host, burst HAVING count(*) >= 3"""
