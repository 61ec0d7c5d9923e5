"""DuckDB SQL for the results of :mod:`rollbook.plans.feed_checks`."""

from rollbook.plans.stores_sql import LOAD_BY_BATCH, OFFERS, RUNS

MISSING_REQUIRED_VALUES = """
SELECT ord, 'full_name' AS column_name, batch_id, 'required' AS rule FROM user_offers WHERE full_name IS NULL
UNION
SELECT ord, 'email', batch_id, 'required' FROM user_offers WHERE email IS NULL"""

OUT_OF_BOUNDS_VALUES = """
SELECT ord, 'full_name' AS column_name, batch_id, 'too_long' AS rule, length(full_name) AS measured
FROM user_offers WHERE regexp_matches(substr(full_name, 121), '[^ ]')
UNION
SELECT ord, 'email', batch_id, 'too_long', length(email)
FROM user_offers WHERE regexp_matches(substr(email, 121), '[^ ]')
UNION
SELECT ord, 'age', batch_id, 'out_of_range', age FROM user_offers WHERE age NOT BETWEEN -2147483648 AND 2147483647"""

EMAIL_COLLISIONS = """
WITH keyed AS (
    SELECT DISTINCT ord, if(regexp_matches(substr(email, 121), '[^ ]'), email, substr(email, 1, 120)) AS email
    FROM user_offers WHERE email IS NOT NULL)
SELECT ord, 'repeats_earlier' AS rule, email, min(ord) OVER (PARTITION BY email) AS first_ord, NULL::BIGINT AS stored_id
FROM keyed QUALIFY ord > first_ord
UNION ALL
SELECT ord, 'already_stored', email, NULL, id FROM keyed JOIN stored_users USING (email)"""

OFFER_OUTCOMES = f"""
WITH {LOAD_BY_BATCH}
SELECT ord, batch_id,
       CASE WHEN stored THEN 'already_stored' WHEN is_first THEN 'inserted' ELSE 'repeat' END AS outcome,
       drawn.id AS drawn_id, registry.id AS user_id
FROM drawn JOIN registry USING (email)
UNION ALL
SELECT ord, batch_id, if(invalid, 'invalid', 'rejected_with_batch'), NULL, NULL FROM offers WHERE rejected"""

BATCH_VERDICTS = f"""
WITH {LOAD_BY_BATCH}
SELECT o.batch_id, if(bool_or(o.invalid), 'rejected', 'committed') AS verdict, count(*) AS offers,
       count(*) FILTER (o.invalid) AS invalid_offers, min(ord) FILTER (o.invalid) AS first_invalid_ord,
       count(*) FILTER (is_first AND NOT stored) AS inserted, count(*) FILTER (stored OR NOT is_first) AS skipped,
       min(id) AS first_id, max(id) AS last_id
FROM offers o LEFT JOIN drawn USING (ord)
GROUP BY o.batch_id"""

MANIFEST_PROBLEMS = """
WITH received AS (SELECT batch_id, count(DISTINCT ord) AS offers FROM user_offers GROUP BY batch_id)
SELECT batch_id, host, declared_rows, coalesce(offers, 0) AS received_rows,
       CASE WHEN started_at IS NULL THEN 'unannounced' WHEN declared_rows IS NULL THEN 'no_count'
            WHEN received_rows < declared_rows THEN 'short' WHEN received_rows > declared_rows THEN 'overfull' END
           AS problem
FROM load_batches FULL JOIN received USING (batch_id)
WHERE problem IS NOT NULL"""

REJECTIONS_BY_DAY_AND_VERSION = f"""
WITH {OFFERS}
SELECT timezone('UTC', created_at)::DATE AS load_day, app_version, count(DISTINCT batch_id) AS batches,
       count(DISTINCT batch_id) FILTER (rejected) AS rejected_batches, count(*) AS offers,
       count(*) FILTER (invalid) AS invalid_offers, count(*) FILTER (rejected AND NOT invalid) AS valid_offers_lost,
       rejected_batches / batches AS reject_rate
FROM offers LEFT JOIN load_batches USING (batch_id)
GROUP BY load_day, app_version"""

REMAINING_IDS = f"""
WITH {OFFERS}, {RUNS}
SELECT *, 2147483647 - highest_id - pending_draws AS ids_left
FROM (SELECT 'users' AS table_name, count(*) AS stored_rows, coalesce(max(id), 0) AS highest_id,
             (SELECT count(*) FROM offers WHERE NOT rejected) AS pending_draws
      FROM stored_users
      UNION ALL
      SELECT 'visits', count(*), coalesce(max(id), 0), (SELECT count(*) FROM runs) FROM stored_visits)"""

OFFER_COLUMN_PROFILE = """
WITH cells AS (
    SELECT unnest(['full_name', 'email', 'age']) AS column_name, unnest([full_name, email, age::VARCHAR]) AS value
    FROM (SELECT DISTINCT * FROM user_offers)),
counts AS (SELECT column_name, value, count(*) AS n FROM cells GROUP BY ALL)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS offers,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS "nulls",
       coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS empties,
       count(value) AS distinct_values, count(value) FILTER (n > 1) AS repeated_values,
       min(length(value))::INTEGER AS min_length, max(length(value))::INTEGER AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM (VALUES ('full_name'), ('email'), ('age')) AS names(column_name) LEFT JOIN counts USING (column_name)
GROUP BY column_name"""
