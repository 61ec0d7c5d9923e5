"""DuckDB SQL equivalents of the plans in :mod:`rollbook.plans.resends`."""

from rollbook.plans.feed_checks_sql import BATCH_VERDICTS

RESENT_BATCHES = """
WITH batches AS (
    SELECT batch_id, min(ord) AS first_ord, count(*) AS offers,
           list((full_name, email, age) ORDER BY full_name, email, age) AS content
    FROM (SELECT DISTINCT * FROM user_offers)
    GROUP BY batch_id)
SELECT batch_id, arg_min(batch_id, first_ord) OVER same AS original_batch_id, offers, count(*) OVER same AS times_sent
FROM batches
WINDOW same AS (PARTITION BY content)
QUALIFY batch_id <> original_batch_id"""

IDS_WASTED_PER_HOST = f"""
SELECT host, count(*) AS batches, sum(inserted + skipped)::BIGINT AS ids_drawn, sum(skipped)::BIGINT AS ids_wasted
FROM ({BATCH_VERDICTS}) LEFT JOIN load_batches USING (batch_id)
GROUP BY host"""

REPEATS_PER_FEED_AND_DAY = """
WITH deliveries AS (
    SELECT 'user_offers' AS feed, ord, received_at FROM user_offers
    UNION ALL SELECT 'visit_runs', ord, received_at FROM visit_runs
    UNION ALL SELECT 'visit_json_lines', ord, received_at FROM visit_json_lines)
SELECT feed, timezone('UTC', received_at)::DATE AS received_day, count(*) AS delivered,
       count(*) - count(DISTINCT ord) AS repeats, max(copies) AS most_copies
FROM (SELECT *, count(*) OVER (PARTITION BY feed, ord) AS copies FROM deliveries)
GROUP BY feed, received_day"""
