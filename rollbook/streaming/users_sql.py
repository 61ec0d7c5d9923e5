"""DuckDB SQL for the final results of :mod:`rollbook.streaming.users`."""

from rollbook.plans.reports_sql import ESCAPED_USER_PAGES
from rollbook.plans.stores_sql import LOAD_BY_ROW, OFFERS

USERS_INSERTED_ON_ARRIVAL = f"""
WITH {LOAD_BY_ROW}
SELECT id, full_name, email, age, received_at AS created_at, ord FROM new_users"""

PUBLISHED_PAGE_BODIES = f"SELECT page_no, row_count, body FROM ({ESCAPED_USER_PAGES})"

BATCH_STATUS = f"""
WITH {OFFERS}
SELECT *, CASE WHEN invalid_offers > 0 THEN 'rejected'
               WHEN declared_rows IS NULL OR declared_rows > offers THEN 'waiting'
               WHEN declared_rows < offers THEN 'overfull' ELSE 'ready' END AS status
FROM (SELECT batch_id, declared_rows, count(ord) AS offers, count(*) FILTER (invalid) AS invalid_offers
      FROM offers FULL JOIN load_batches USING (batch_id)
      GROUP BY batch_id, declared_rows)"""
